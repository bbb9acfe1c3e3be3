-- App events per 30 s event-time window sliding by 10 s.
SELECT s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM (SELECT ts_ms - (ts_ms % 10000) - k * 10000 AS s FROM app_events, unnest([0, 1, 2]) t(k))
GROUP BY s
