-- Hash of word totals over every landed line: field = word, value = total as text.
SELECT word AS field, count(*)::VARCHAR AS value
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM text_lines)
GROUP BY word
