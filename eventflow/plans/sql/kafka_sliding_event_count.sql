-- Sliding 30 s / 10 s per-guid counts of valid page-event lines from the topic.
WITH page_event_lines AS (
  SELECT try(decode(value)) AS value, partition AS line_no, "offset", NULL::VARCHAR AS file, NULL::TIMESTAMP AS recv_ts
  FROM kafka_records WHERE topic = 'page-events' AND try(decode(value)) IS NOT NULL
), split AS (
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
  SELECT n_guid AS guid, n_ts AS ts_ms FROM typed
  WHERE len(f) >= 5 AND n_guid IS NOT NULL AND n_ts IS NOT NULL AND n_dur IS NOT NULL
)
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM (SELECT guid, ts_ms - (ts_ms % 10000) - k * 10000 AS s FROM ev, unnest([0, 1, 2]) t(k))
GROUP BY guid, s
