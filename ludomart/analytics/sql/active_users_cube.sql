SELECT date_trunc('month', event_time)::DATE AS month_start, utm_campaign, platform, country,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_name = 'payment_completed') AS paying_users,
       sum(paid)::DECIMAL(38, 4) AS revenue,
       revenue::DOUBLE / active_users AS arpu,
       revenue::DOUBLE / nullif(paying_users, 0) AS arppu
FROM {{attributed_events}}
GROUP BY month_start, CUBE (utm_campaign, platform, country)
