WITH paused AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM {{scoped_events}}
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS session_number
    FROM paused
)
SELECT user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (event_name = 'battle_finish') AS battles,
       sum(paid)::DECIMAL(38, 4) AS revenue
FROM numbered
GROUP BY ALL
