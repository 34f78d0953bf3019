WITH battles AS (
    SELECT user_id, event_time, event_id, result IS DISTINCT FROM 'win' AS lost,
           count(*) FILTER (result = 'win') OVER in_order AS wins_so_far,
           coalesce(lead(event_time) OVER in_order > event_time + INTERVAL 7 DAYS, true) AS quit
    FROM {{unique_events}}
    WHERE event_name = 'battle_finish'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
), streaks AS (
    SELECT *, count(*) FILTER (lost) OVER (PARTITION BY user_id, wins_so_far ORDER BY event_time, event_id) AS streak
    FROM battles
)
SELECT streak, count(*) AS battles, count(DISTINCT user_id) AS users, count(*) FILTER (quit) AS quits,
       quits / count(*) AS quit_rate
FROM streaks
WHERE event_time <= TIMESTAMP '2026-12-25'
GROUP BY streak
