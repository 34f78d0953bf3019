WITH steps AS (
    SELECT user_id, event_name AS first_event,
           lead(event_name, 1) OVER in_order AS second_event, lead(event_name, 2) OVER in_order AS third_event,
           epoch(lead(event_time, 1) OVER in_order - event_time) AS first_pause,
           epoch(lead(event_time, 2) OVER in_order - lead(event_time, 1) OVER in_order) AS second_pause,
           epoch(lead(event_time, 3) OVER in_order - lead(event_time, 2) OVER in_order) AS third_pause
    FROM {{unique_events}}
    WHERE event_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT first_event, second_event, third_event, count(*) AS paths, count(DISTINCT user_id) AS users,
       count(*) FILTER (third_pause IS NULL OR third_pause > 1800) AS exits
FROM steps
WHERE first_pause <= 1800 AND second_pause <= 1800
GROUP BY ALL
