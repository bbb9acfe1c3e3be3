-- App events per 30 s ingest-time window.
SELECT recv_ms - (recv_ms % 30000) AS window_start_ms, recv_ms - (recv_ms % 30000) + 30000 AS window_end_ms,
       count(*)::BIGINT AS n
FROM app_events GROUP BY ALL
