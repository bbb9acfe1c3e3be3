-- Per guid event-time sessions (gap 30 s) with a count per event kind.
WITH g AS (SELECT guid, ts_ms, event_id,
                  CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms) > 30000
                       OR lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms) IS NULL THEN 1 ELSE 0 END AS new
           FROM app_events WHERE guid IS NOT NULL),
s AS (SELECT *, sum(new) OVER (PARTITION BY guid ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g),
b AS (SELECT guid, sid, min(ts_ms) AS session_start_ms, max(ts_ms) + 30000 AS session_end_ms, count(*)::BIGINT AS n
      FROM s GROUP BY guid, sid),
k AS (SELECT guid, sid, event_id, count(*)::BIGINT AS c FROM s WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT b.guid, session_start_ms, session_end_ms, n,
       coalesce((SELECT map(list(k.event_id), list(k.c)) FROM k WHERE k.guid = b.guid AND k.sid = b.sid),
                MAP {}::MAP(VARCHAR, BIGINT)) AS kinds
FROM b
