WITH RECURSIVE stages(stage, event_name) AS (
    VALUES (1, 'registered'), (2, 'tutorial'), (3, 'battle_finish'), (4, 'scene_unlock'),
           (5, 'payment_started'), (6, 'payment_completed')
), steps AS (
    SELECT user_id, utm_campaign, stage, event_time,
           row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS place
    FROM {{attributed_events}} JOIN stages USING (event_name)
), reached(user_id, utm_campaign, stage, place, began, event_time) AS (
    SELECT user_id, utm_campaign, stage, min(place), min(event_time), min(event_time)
    FROM steps
    WHERE stage = 1
    GROUP BY ALL
    UNION ALL
    SELECT s.user_id, s.utm_campaign, s.stage, min(s.place), r.began, min(s.event_time)
    FROM reached r JOIN steps s ON s.user_id = r.user_id AND s.stage = r.stage + 1
    WHERE s.place > r.place AND s.event_time <= r.began + INTERVAL 7 DAYS
    GROUP BY ALL
)
SELECT utm_campaign, stage, event_name, count(user_id) AS users, avg(epoch(event_time - began)) AS mean_seconds
FROM (SELECT DISTINCT utm_campaign, unnest([1, 2, 3, 4, 5, 6]) AS stage FROM reached)
JOIN stages USING (stage)
LEFT JOIN reached USING (utm_campaign, stage)
GROUP BY ALL
