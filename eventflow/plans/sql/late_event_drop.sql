-- Sliding per-guid counts where a row skips windows closed when it arrived.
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
), t AS (
  SELECT guid, ts_ms,
         max(ts_ms) OVER (ORDER BY recv_ts, file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev),
w AS (SELECT guid, wm, ts_ms - (ts_ms % 10000) - k * 10000 AS s FROM t, unnest([0, 1, 2]) u(k))
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms,
       sum(CASE WHEN wm IS NULL OR s + 30000 > wm THEN 1 ELSE 0 END)::BIGINT AS n,
       sum(CASE WHEN wm IS NULL OR s + 30000 > wm THEN 0 ELSE 1 END)::BIGINT AS dropped
FROM w GROUP BY guid, s HAVING n >= 1
