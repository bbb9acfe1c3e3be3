-- Per guid, app events per 30 s ingest-time window sliding by 10 s.
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM (SELECT guid, recv_ms - (recv_ms % 10000) - k * 10000 AS s
      FROM app_events, unnest([0, 1, 2]) t(k) WHERE guid IS NOT NULL)
GROUP BY guid, s
