-- Per guid, app events per 30 s event-time window.
SELECT guid, ts_ms - (ts_ms % 30000) AS window_start_ms, ts_ms - (ts_ms % 30000) + 30000 AS window_end_ms,
       count(*)::BIGINT AS n
FROM app_events WHERE guid IS NOT NULL GROUP BY ALL
