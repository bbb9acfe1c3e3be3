-- Per guid and UTC day, both inputs without repeated deliveries, with the profile.
WITH v AS (SELECT DISTINCT try_cast(trim(f[1], ' ') AS BIGINT) AS guid, f[2] AS event_id, try_cast(trim(f[3], ' ') AS BIGINT) AS ts_ms, f[4] AS page_id, try_cast(trim(f[5], ' ') AS INT) AS duration
      FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM page_event_lines)
      WHERE len(f) >= 5 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+') AND guid IS NOT NULL AND ts_ms IS NOT NULL AND duration IS NOT NULL),
e AS (SELECT DISTINCT guid, session_id, event_id, ts_ms, list_sort(map_entries(event_info)) AS info FROM app_events WHERE guid IS NOT NULL),
d AS (SELECT guid, ts_ms, 1 AS app, (coalesce(event_id, '') = 'appLaunch')::INT AS launch, 0 AS page, 0 AS seconds FROM e
      UNION ALL SELECT guid, ts_ms, 0, 0, 1, duration FROM v)
SELECT guid, day_start_ms, app_events, launches, page_views, page_seconds, age, city
FROM (SELECT guid, ts_ms - ts_ms % 86400000 AS day_start_ms, sum(app)::BIGINT AS app_events, sum(launch)::BIGINT AS launches,
             sum(page)::BIGINT AS page_views, sum(seconds)::BIGINT AS page_seconds FROM d GROUP BY ALL)
LEFT JOIN profile_snapshot ON id = guid::VARCHAR
