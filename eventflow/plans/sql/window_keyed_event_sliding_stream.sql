-- Per guid sliding windows; the 2 min watermark moves once per hour of arrivals, and rows skip windows it has closed.
WITH hours AS (SELECT recv_ms - recv_ms % 3600000 AS h, max(ts_ms) AS high FROM app_events GROUP BY h),
marks AS (SELECT h, max(high) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS wm FROM hours),
w AS (SELECT guid, wm, ts_ms - ts_ms % 10000 - k * 10000 AS s
      FROM app_events JOIN marks ON h = recv_ms - recv_ms % 3600000, unnest([0, 1, 2]) u(k) WHERE guid IS NOT NULL)
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM w WHERE wm IS NULL OR s + 30000 > wm GROUP BY guid, s
