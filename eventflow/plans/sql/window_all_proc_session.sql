-- Global ingest-time sessions split by pauses over 30 s.
WITH g AS (SELECT recv_ms, CASE WHEN recv_ms - lag(recv_ms) OVER (ORDER BY recv_ms) > 30000
                                OR lag(recv_ms) OVER (ORDER BY recv_ms) IS NULL THEN 1 ELSE 0 END AS new
           FROM app_events),
s AS (SELECT recv_ms, sum(new) OVER (ORDER BY recv_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT min(recv_ms) AS session_start_ms, max(recv_ms) + 30000 AS session_end_ms, count(*)::BIGINT AS n
FROM s GROUP BY sid
