-- Each distinct app event (all columns but seq, recv_ms, lane) at its first arrival.
SELECT arg_min(seq, seq) AS seq, guid, session_id, event_id, ts_ms,
       arg_min(event_info, seq) AS event_info, arg_min(recv_ms, seq) AS recv_ms, arg_min(lane, seq) AS lane,
       count(*)::BIGINT AS copies
FROM app_events
GROUP BY guid, session_id, event_id, ts_ms, list_sort(map_entries(event_info))
