WITH picks AS (SELECT *, unnest(team) AS heroine FROM {{started_battles}} WHERE won IS NOT NULL),
upgrades AS (FROM {{unique_events}} WHERE event_name = 'heroine_upgrade' AND final_level IS NOT NULL),
levelled AS (
    SELECT p.user_id, p.event_id, p.heroine, p.won,
           first(u.final_level ORDER BY u.event_time DESC, u.event_id DESC) AS level
    FROM picks p
    LEFT JOIN upgrades u ON u.user_id = p.user_id AND u.item_id = p.heroine
                        AND (u.event_time, u.event_id) < (p.event_time, p.event_id)
    GROUP BY ALL
)
SELECT heroine, level, count(*) AS battles, count(*) FILTER (won) AS wins, count(DISTINCT user_id) AS users
FROM levelled
GROUP BY ALL
