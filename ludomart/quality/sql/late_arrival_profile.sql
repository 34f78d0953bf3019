WITH arrivals AS (
    SELECT *, epoch(received_at - event_time)::BIGINT AS delay,
           max(event_time) OVER (PARTITION BY user_id ORDER BY event_id) AS latest
    FROM game_events
)
SELECT received_at::DATE AS received_date, count(*) AS events,
       count(*) FILTER (event_time IS NULL) AS no_time,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
       count(*) FILTER (delay BETWEEN 61 AND 3600) AS within_hour,
       count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS later,
       count(user_id) FILTER (latest > event_time) AS out_of_order,
       max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY ALL
