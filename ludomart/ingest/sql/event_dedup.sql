SELECT min(event_id) AS event_id, user_id, event_time, event_name, app_version, min(received_at) AS received_at,
       count(*) AS copies, count(DISTINCT event_id) AS sends
FROM game_events
GROUP BY user_id, event_time, event_name, app_version, parameters
