WITH fresh AS (WITH game_events AS (FROM pending_events) SELECT user_id FROM {{scoped_events}})
SELECT coalesce(install_time::DATE, DATE '1970-01-01') AS install_date,
       coalesce(utm_campaign, '') AS utm_campaign, coalesce(platform, '') AS platform,
       coalesce(country, '') AS country, coalesce(app_version, '') AS app_version,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM fresh LEFT JOIN {{user_data}} USING (user_id)
GROUP BY ALL
