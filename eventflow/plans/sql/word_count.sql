-- Word counts over the latest version of every file, split on single spaces.
WITH cur AS (
  SELECT value FROM text_lines t
  WHERE mtime = (SELECT max(mtime) FROM text_lines u WHERE u.path = t.path))
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM cur)
GROUP BY word
