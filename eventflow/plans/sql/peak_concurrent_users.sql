-- Users within 30 s of an event, counted at every event and every start of an hour.
WITH e AS (SELECT DISTINCT guid, ts_ms FROM app_events WHERE guid IS NOT NULL),
t AS (SELECT ts_ms AS t FROM e UNION SELECT (ts_ms + 29999) // 3600000 * 3600000 FROM e WHERE (ts_ms + 29999) // 3600000 > ts_ms // 3600000),
n AS (SELECT t, count(DISTINCT guid)::BIGINT AS users FROM t JOIN e ON ts_ms <= t AND ts_ms > t - 30000 GROUP BY t)
SELECT t - t % 3600000 AS hour_start_ms, max(users) AS peak_users, arg_max(t, (users, -t)) AS peak_ms FROM n GROUP BY 1
