-- Per guid event-time sessions split by gaps over 30 s; bounds are session bounds.
WITH g AS (SELECT guid, ts_ms,
                  CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms) > 30000
                       OR lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms) IS NULL THEN 1 ELSE 0 END AS new
           FROM app_events WHERE guid IS NOT NULL),
s AS (SELECT guid, ts_ms, sum(new) OVER (PARTITION BY guid ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT guid, min(ts_ms) AS window_start_ms, max(ts_ms) + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM s GROUP BY guid, sid
