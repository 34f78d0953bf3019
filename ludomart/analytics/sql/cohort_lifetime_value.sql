WITH events AS (SELECT *, date_trunc('month', install_time)::DATE AS install_month FROM {{attributed_events}}),
cohorts AS (
    SELECT install_month, utm_campaign, count(DISTINCT user_id) AS cohort_users, max(age) AS last_day
    FROM events
    GROUP BY ALL
)
SELECT install_month, utm_campaign, day, cohort_users,
       count(DISTINCT user_id) FILTER (age <= day) AS payers,
       coalesce(sum(paid) FILTER (age = day), 0)::DECIMAL(38, 4) AS revenue,
       coalesce(sum(paid) FILTER (age <= day), 0)::DECIMAL(38, 4) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_users AS ltv
FROM (SELECT *, unnest(generate_series(0, last_day)) AS day FROM cohorts)
LEFT JOIN (FROM events WHERE event_name = 'payment_completed') USING (install_month, utm_campaign)
GROUP BY install_month, utm_campaign, day, cohort_users
