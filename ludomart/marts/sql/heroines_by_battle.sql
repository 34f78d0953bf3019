WITH starts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS battle_number,
           list_distinct(heroines) AS team
    FROM {{attributed_events}}
    WHERE event_name = 'battle_start'
)
SELECT utm_campaign, platform, country, app_version, battle_number, heroine, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(CASE WHEN len(team) > 0 THEN team ELSE ['_none'] END) AS heroine FROM starts)
GROUP BY ALL
