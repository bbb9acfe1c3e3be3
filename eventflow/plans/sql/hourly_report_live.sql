-- Each hour's total once the watermark (slowest active lane, per hour of arrivals) has passed it, and again when late rows come.
WITH e AS (SELECT recv_ms - recv_ms % 3600000 AS b, lane, ts_ms - ts_ms % 3600000 AS h, ts_ms FROM app_events),
lanes AS (SELECT b, max(max(ts_ms)) OVER (PARTITION BY lane ORDER BY b) AS mark FROM e GROUP BY b, lane),
marks AS (SELECT b, max(min(mark)) OVER (ORDER BY b) AS wm FROM lanes GROUP BY b),
hours AS (SELECT h, min(b) AS first_b FROM e GROUP BY h),
due AS (SELECT h, coalesce(min(b), (SELECT max(b) FROM marks)) AS due FROM hours LEFT JOIN marks ON wm >= h + 3600000 AND b >= first_b GROUP BY h),
moments AS (SELECT DISTINCT h, b FROM e JOIN due USING (h) WHERE b >= due UNION SELECT h, due FROM due)
SELECT m.h AS hour_start_ms, row_number() OVER (PARTITION BY m.h ORDER BY m.b)::INT AS revision, m.b AS batch_ms, count(*)::BIGINT AS n
FROM moments m JOIN e ON e.h = m.h AND e.b <= m.b GROUP BY m.h, m.b
