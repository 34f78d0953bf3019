WITH marked AS (
    SELECT *,
           event_name = 'payment_completed' AS pays,
           event_time::DATE = install_date AS on_first_date,
           user_id IN (SELECT user_id FROM {{scoped_events}} WHERE event_name = 'login') AS logs_in
    FROM {{registered_user_events}}
)
SELECT event_time::DATE AS date, utm_campaign, platform, country, app_version,
       count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (pays) AS paying_users,
       count(*) FILTER (pays) AS payments,
       coalesce(sum(amount) FILTER (pays), 0)::DECIMAL(38, 4) AS total_revenue,
       count(*) AS total_events,
       count(DISTINCT user_id) FILTER (on_first_date) AS installs,
       count(DISTINCT user_id) FILTER (on_first_date AND logs_in) AS logins
FROM marked
GROUP BY ALL
