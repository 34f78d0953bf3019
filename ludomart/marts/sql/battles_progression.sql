WITH attributed AS {{attributed_events}},
reached AS (
    SELECT *, row_number() OVER by_time AS battle_number,
           coalesce(epoch(event_time - lag(event_time) OVER by_time), 0) AS waited
    FROM attributed
    WHERE event_name = 'battle_finish'
    WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time)
    UNION ALL
    SELECT *, 0, 0 FROM attributed
)
SELECT install_date, utm_campaign, platform, country, app_version, battle_number,
       count(DISTINCT user_id) AS users, sum(waited)::BIGINT AS time_to_reach
FROM reached
GROUP BY ALL
