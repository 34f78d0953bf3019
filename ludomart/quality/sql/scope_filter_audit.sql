WITH judged AS (
    SELECT *,
           coalesce(event_time BETWEEN TIMESTAMP '2026-02-01' AND TIMESTAMP '2027-01-01', false) AS timely,
           coalesce(app_version >= '0.30.3' AND app_version <> 'dashboards_test', false) AS reported
    FROM game_events
)
SELECT app_version, count(*) AS events,
       count(*) - count(user_id) AS no_user,
       count(user_id) FILTER (NOT timely) AS outside_window,
       count(user_id) FILTER (timely AND NOT reported) AS version_dropped,
       count(user_id) FILTER (timely AND reported) AS kept,
       count(DISTINCT user_id) AS users,
       CASE WHEN regexp_full_match(app_version, '[0-9]+\.[0-9]+\.[0-9]+')
            THEN (string_split(app_version, '.')::DOUBLE[] >= [0, 30, 3]) <> (app_version >= '0.30.3')
       END AS misjudged
FROM judged
GROUP BY app_version
