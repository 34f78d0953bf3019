WITH followed AS (
    SELECT *, lead(event_name) OVER of_its_kind AS next_name, epoch(lead(event_time) OVER of_its_kind - event_time) AS wait
    FROM (SELECT DISTINCT ON (event_id) * FROM {{window_events}} WHERE app_version <> 'dashboards_test')
    WINDOW of_its_kind AS (
        PARTITION BY user_id, event_name IN ('battle_start', 'battle_finish'),
                     event_name IN ('payment_started', 'payment_completed')
        ORDER BY event_time, event_id)
)
SELECT app_version, count(DISTINCT user_id) AS users, count(*) AS events,
       count(*) FILTER (event_name = 'client_error') AS errors,
       1 - count(DISTINCT user_id) FILTER (event_name = 'client_error') / users AS error_free_users,
       count(*) FILTER (event_name = 'battle_start' AND next_name = 'battle_finish')
           / nullif(count(*) FILTER (event_name = 'battle_start'), 0) AS battles_finished,
       count(*) FILTER (event_name = 'payment_started' AND next_name = 'payment_completed' AND wait <= 1800)
           / nullif(count(*) FILTER (event_name = 'payment_started'), 0) AS payments_completed
FROM followed
GROUP BY app_version
