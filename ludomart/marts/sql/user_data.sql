WITH tallied AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, platform) AS platform_uses,
           count(*) OVER (PARTITION BY user_id, country) AS country_uses,
           event_name = 'registered' AS registers
    FROM {{scoped_events}}
), chosen AS (
    SELECT user_id,
           min(event_time) AS install_time,
           any_value(platform ORDER BY platform_uses DESC, platform) AS platform,
           any_value(country ORDER BY country_uses DESC, country) AS country,
           any_value(utm_campaign ORDER BY event_time, event_id) FILTER (registers) AS campaign,
           any_value(no_jokers ORDER BY event_time, event_id) FILTER (registers) AS arm,
           any_value(app_version ORDER BY event_time, event_id) FILTER (registers) AS first_version
    FROM tallied
    GROUP BY user_id
)
SELECT user_id, install_time,
       coalesce(nullif(platform, ''), 'other') AS platform,
       coalesce(nullif(country, ''), 'other') AS country,
       coalesce(nullif(campaign, ''), 'other') AS utm_campaign,
       coalesce(nullif(arm, ''), 'other') AS ab_jockers,
       coalesce(first_version, '') AS app_version
FROM chosen
