-- Per guid, app events in 30 s windows sliding by 10 s, every row counted.
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM (SELECT guid, ts_ms - (ts_ms % 10000) - k * 10000 AS s
      FROM app_events, unnest([0, 1, 2]) t(k) WHERE guid IS NOT NULL)
GROUP BY guid, s
