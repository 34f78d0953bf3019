WITH favourite AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, user_id, platform, country, utm_campaign,
           version_in_use
    FROM {{attributed_events}}
    GROUP BY 1, 2, 3, 4, 5, 6
    QUALIFY row_number() OVER (PARTITION BY week_start, user_id ORDER BY count(*) DESC, version_in_use) = 1
)
SELECT week_start, platform, country, version_in_use AS app_version, utm_campaign, count(*) AS wau
FROM favourite
GROUP BY ALL
