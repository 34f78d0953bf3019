WITH cells AS (
    SELECT date_trunc('hour', event_time) AS time, platform, version_in_use AS app_version,
           count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (event_name = 'payment_completed') AS paying_users,
           count(*) FILTER (event_name = 'payment_completed') AS payments,
           sum(paid)::DECIMAL(38, 4) AS total_revenue,
           count(*) AS total_events,
           histogram(event_name)::MAP(VARCHAR, BIGINT) AS by_name
    FROM {{attributed_events}}
    GROUP BY ALL
)
SELECT * EXCLUDE (by_name),
       coalesce(by_name['login'], 0) AS login,
       coalesce(by_name['battle_start'], 0) AS battle_start,
       coalesce(by_name['battle_finish'], 0) AS battle_finish,
       coalesce(by_name['heroine_upgrade'], 0) AS heroine_upgrade,
       coalesce(by_name['new_video'], 0) AS new_video,
       coalesce(by_name['new_photo'], 0) AS new_photo,
       coalesce(by_name['battlepass_gain'], 0) AS battlepass_gain,
       coalesce(by_name['payment_started'], 0) AS payment_started,
       coalesce(by_name['payment_completed'], 0) AS payment_completed
FROM cells
