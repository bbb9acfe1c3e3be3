-- Users by first active UTC day and the days on which they came back.
WITH d AS (SELECT DISTINCT guid, ts_ms - ts_ms % 86400000 AS day FROM app_events WHERE guid IS NOT NULL),
f AS (SELECT guid, min(day) AS first_day_ms FROM d GROUP BY guid),
n AS (SELECT first_day_ms, ((day - first_day_ms) // 86400000)::INT AS days_later, count(*)::BIGINT AS users FROM d JOIN f USING (guid) GROUP BY ALL)
SELECT first_day_ms, days_later, users, users / max(users) OVER (PARTITION BY first_day_ms) AS share FROM n
