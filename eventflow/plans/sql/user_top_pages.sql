-- Per guid the ten pages with the most viewing seconds; re-landed lines count once.
WITH v AS (SELECT DISTINCT try_cast(trim(f[1], ' ') AS BIGINT) AS guid, f[2] AS event_id, try_cast(trim(f[3], ' ') AS BIGINT) AS ts_ms, f[4] AS page_id, try_cast(trim(f[5], ' ') AS INT) AS duration
      FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM page_event_lines)
      WHERE len(f) >= 5 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+') AND guid IS NOT NULL AND ts_ms IS NOT NULL AND duration IS NOT NULL)
SELECT guid, (row_number() OVER (PARTITION BY guid ORDER BY seconds DESC, page_id))::INT AS rank, page_id, seconds, views
FROM (SELECT guid, page_id, sum(duration)::BIGINT AS seconds, count(*)::BIGINT AS views FROM v GROUP BY guid, page_id)
QUALIFY rank <= 10
