WITH judged AS (
    SELECT event_time::DATE AS date,
           CASE WHEN event_name = 'payment_completed' THEN amount END AS paid,
           coalesce(app_version >= '0.30.3' AND app_version <> 'dashboards_test', false) AS hourly,
           user_id IN (SELECT user_id FROM {{scoped_events}} WHERE event_name = 'registered') AS daily
    FROM {{window_events}}
)
SELECT date, count(*) FILTER (hourly) AS hourly_events, count(*) FILTER (daily) AS daily_events,
       count(*) FILTER (NOT daily) AS unregistered_events, count(*) FILTER (NOT hourly) AS off_version_events,
       coalesce(sum(paid) FILTER (hourly), 0)::DECIMAL(38, 4) AS hourly_revenue,
       coalesce(sum(paid) FILTER (daily), 0)::DECIMAL(38, 4) AS daily_revenue
FROM judged
WHERE hourly OR daily
GROUP BY date
