-- Word totals over every landed line, each file version counted in full.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM text_lines)
GROUP BY word
