-- Each line split on commas with trailing empty fields dropped.
WITH split AS (
  SELECT file, line_no, recv_ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM page_event_lines
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS n_guid,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS n_ts,
         CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS n_dur
  FROM split
), ev AS (
  SELECT file, line_no, recv_ts, n_guid AS guid, f[2] AS event_id, n_ts AS ts_ms, f[4] AS page_id, n_dur AS duration
  FROM typed
  WHERE len(f) >= 5 AND n_guid IS NOT NULL AND n_ts IS NOT NULL AND n_dur IS NOT NULL
)
SELECT file, line_no, f AS fields FROM split
