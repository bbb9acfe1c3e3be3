-- Arrivals, late arrivals and worst lag per lane and ingest hour.
WITH l AS (
  SELECT seq, lane, ts_ms, recv_ms,
         max(CASE WHEN lane = 0 THEN ts_ms END) OVER p AS m0,
         max(CASE WHEN lane = 1 THEN ts_ms END) OVER p AS m1,
         max(CASE WHEN lane = 2 THEN ts_ms END) OVER p AS m2,
         max(CASE WHEN lane = 3 THEN ts_ms END) OVER p AS m3
  FROM app_events WINDOW p AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), t AS (
  SELECT *, CASE WHEN m0 IS NOT NULL AND m1 IS NOT NULL AND m2 IS NOT NULL AND m3 IS NOT NULL
                 THEN least(m0, m1, m2, m3) END AS watermark_ms
  FROM l
)
SELECT lane, recv_ms - (recv_ms % 3600000) AS hour_start_ms, count(*)::BIGINT AS n,
       sum(CASE WHEN ts_ms < watermark_ms THEN 1 ELSE 0 END)::BIGINT AS n_late,
       max(CASE WHEN ts_ms < watermark_ms THEN watermark_ms - ts_ms END) AS max_behind_ms
FROM t GROUP BY ALL
