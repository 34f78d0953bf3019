SELECT date_trunc('month', event_time)::DATE AS month_start, platform, country,
       version_in_use AS app_version, utm_campaign, count(DISTINCT user_id) AS mau
FROM {{attributed_events}}
GROUP BY ALL
