-- Per guid sessions on recorded ingest time, closed after 30 s without arrivals.
WITH g AS (SELECT guid, recv_ms,
                  CASE WHEN recv_ms - lag(recv_ms) OVER (PARTITION BY guid ORDER BY recv_ms) > 30000
                       OR lag(recv_ms) OVER (PARTITION BY guid ORDER BY recv_ms) IS NULL THEN 1 ELSE 0 END AS new
           FROM app_events WHERE guid IS NOT NULL),
s AS (SELECT guid, recv_ms, sum(new) OVER (PARTITION BY guid ORDER BY recv_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT guid, min(recv_ms) AS session_start_ms, max(recv_ms) + 30000 AS session_end_ms, count(*)::BIGINT AS n
FROM s GROUP BY guid, sid
