-- Sessions by the day of their first event, and how far each went from ad to click to collected item.
WITH s AS (SELECT session_id, min(ts_ms) AS start, min(ts_ms) FILTER (event_id = 'adShow') AS shown FROM app_events WHERE session_id IS NOT NULL GROUP BY 1),
c AS (SELECT s.session_id, min(ts_ms) AS clicked FROM s JOIN app_events e ON e.session_id = s.session_id AND event_id = 'adClick' AND ts_ms >= shown GROUP BY 1),
i AS (SELECT DISTINCT c.session_id FROM c JOIN app_events e ON e.session_id = c.session_id AND event_id = 'itemCollect' AND ts_ms >= clicked)
SELECT start - start % 86400000 AS day_start_ms, count(*)::BIGINT AS sessions, count(shown)::BIGINT AS shown,
       count(c.session_id)::BIGINT AS clicked, count(i.session_id)::BIGINT AS collected
FROM s LEFT JOIN c USING (session_id) LEFT JOIN i USING (session_id) GROUP BY 1
