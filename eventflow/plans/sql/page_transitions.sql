-- Pairs of consecutive views of a guid at most 30 s apart; re-landed lines count once.
WITH v AS (SELECT DISTINCT try_cast(trim(f[1], ' ') AS BIGINT) AS guid, f[2] AS event_id, try_cast(trim(f[3], ' ') AS BIGINT) AS ts_ms, f[4] AS page_id, try_cast(trim(f[5], ' ') AS INT) AS duration
      FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM page_event_lines)
      WHERE len(f) >= 5 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+') AND guid IS NOT NULL AND ts_ms IS NOT NULL AND duration IS NOT NULL),
n AS (SELECT guid, ts_ms, page_id, lead(ts_ms) OVER w AS next_ts, lead(page_id) OVER w AS next_page
      FROM v WINDOW w AS (PARTITION BY guid ORDER BY ts_ms, page_id))
SELECT page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS n, count(DISTINCT guid)::BIGINT AS users
FROM n WHERE next_ts - ts_ms <= 30000 GROUP BY ALL
