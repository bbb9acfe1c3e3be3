-- Global event-time sessions split by gaps over 30 s.
WITH g AS (SELECT ts_ms, CASE WHEN ts_ms - lag(ts_ms) OVER (ORDER BY ts_ms) > 30000
                              OR lag(ts_ms) OVER (ORDER BY ts_ms) IS NULL THEN 1 ELSE 0 END AS new
           FROM app_events),
s AS (SELECT ts_ms, sum(new) OVER (ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT min(ts_ms) AS session_start_ms, max(ts_ms) + 30000 AS session_end_ms, count(*)::BIGINT AS n
FROM s GROUP BY sid
