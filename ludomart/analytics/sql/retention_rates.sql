SELECT date_trunc('week', install_time)::DATE AS install_week, utm_campaign, day,
       count(DISTINCT user_id) AS cohort_users,
       count(DISTINCT user_id) FILTER (age = day) AS retained_users,
       count(DISTINCT user_id) FILTER (age >= day) AS returned_users,
       retained_users / cohort_users AS retention
FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS day FROM {{attributed_events}})
WHERE date_trunc('hour', install_time) + to_days(day + 1) <= TIMESTAMP '2027-01-01'
GROUP BY install_week, utm_campaign, day
