-- Keyless records carrying every valid landed page-event line verbatim.
WITH split AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM page_event_lines)
SELECT NULL::BLOB AS key, value FROM split
WHERE len(f) >= 5
  AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(f[5]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL
