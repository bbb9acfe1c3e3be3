-- Kinds spelled right, users restored from their session, each event once, and why it can't be used.
WITH kinds AS (SELECT unnest(['appLaunch', 'pageLoad', 'adShow', 'adClick', 'itemShare', 'itemCollect', 'putBack', 'wakeUp', 'appClose']) AS kind),
owners AS (SELECT session_id, min(guid) AS owner FROM app_events WHERE guid IS NOT NULL AND session_id IS NOT NULL
           GROUP BY session_id HAVING count(DISTINCT guid) = 1),
r AS (SELECT seq, coalesce(guid, owner) AS guid, session_id, coalesce(kind, event_id) AS event_id, ts_ms, event_info
      FROM app_events LEFT JOIN owners USING (session_id) LEFT JOIN kinds ON lower(kind) = lower(trim(event_id, ' ' || chr(9))))
SELECT min(seq) AS seq, guid, session_id, event_id, ts_ms, arg_min(event_info, seq) AS event_info,
       CASE WHEN event_id IS NULL OR event_id NOT IN (SELECT kind FROM kinds) THEN 'kind' WHEN guid IS NULL THEN 'user' END AS reason
FROM r GROUP BY guid, session_id, event_id, ts_ms, list_sort(map_entries(event_info))
