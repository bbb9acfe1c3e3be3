-- Every event on main; exact appLaunch also on launch; exact putBack also on back as JSON.
SELECT seq, 'main' AS route, NULL::VARCHAR AS json FROM app_events
UNION ALL
SELECT seq, 'launch', NULL FROM app_events WHERE event_id = 'appLaunch'
UNION ALL
SELECT seq, 'back', to_json({'guid': guid, 'sessionId': session_id, 'eventId': event_id,
                             'timeStamp': ts_ms, 'eventInfo': event_info})::VARCHAR
FROM app_events WHERE event_id = 'putBack'
