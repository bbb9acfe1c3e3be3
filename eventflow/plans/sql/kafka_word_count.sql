-- Word totals over usable records of the text-lines topic.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
      FROM (SELECT try(decode(value)) AS value FROM kafka_records WHERE topic = 'text-lines')
      WHERE value IS NOT NULL)
GROUP BY word
