SELECT utm_campaign, platform, country, app_version, final_level, item_id AS heroine,
       count(DISTINCT user_id) AS upgrades
FROM {{registered_user_events}}
WHERE event_name = 'heroine_upgrade'
GROUP BY ALL
