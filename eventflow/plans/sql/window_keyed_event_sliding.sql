-- Per guid sliding windows where rows behind the 2 min watermark skip closed windows.
WITH t AS (SELECT guid, ts_ms,
                  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS wm
           FROM app_events),
w AS (SELECT guid, wm, ts_ms - (ts_ms % 10000) - k * 10000 AS s FROM t, unnest([0, 1, 2]) u(k) WHERE guid IS NOT NULL)
SELECT guid, s AS window_start_ms, s + 30000 AS window_end_ms, count(*)::BIGINT AS n
FROM w WHERE wm IS NULL OR s + 30000 > wm GROUP BY guid, s
