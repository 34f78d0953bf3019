WITH counted AS (
    SELECT user_id, country,
           count(*) OVER (by_time RANGE INTERVAL 59 SECONDS PRECEDING) AS in_minute,
           count(*) OVER (by_time RANGE INTERVAL 3599 SECONDS PRECEDING) AS in_hour,
           count(*) OVER (by_time RANGE INTERVAL 86399 SECONDS PRECEDING) AS in_day
    FROM {{scoped_events}}
    WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, count(*) AS events, max(in_minute) AS peak_minute, max(in_hour) AS peak_hour,
       max(in_day) AS peak_day, count(DISTINCT country) FILTER (country <> '') AS countries
FROM counted
GROUP BY user_id
