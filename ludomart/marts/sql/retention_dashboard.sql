WITH cells AS (
    SELECT install_date, age AS day, platform, country, app_version, utm_campaign,
           count(DISTINCT user_id) AS retained_users
    FROM {{attributed_events}}
    GROUP BY ALL
), cohorts AS (
    SELECT install_date, utm_campaign, max(retained_users) AS cohort_size FROM cells GROUP BY ALL
)
SELECT cells.* EXCLUDE (retained_users), cohort_size, retained_users
FROM cells JOIN cohorts USING (install_date, utm_campaign)
