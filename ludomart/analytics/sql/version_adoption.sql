WITH closing AS (
    SELECT DISTINCT ON (user_id, date) user_id, event_time::DATE AS date, app_version
    FROM {{scoped_events}}
    ORDER BY event_time DESC, event_id DESC
), compared AS (
    SELECT *, lag(app_version) OVER (PARTITION BY user_id ORDER BY date) AS earlier,
           count(*) OVER (PARTITION BY date) AS everyone
    FROM closing
)
SELECT date, app_version, count(*) AS users, count(*) / max(everyone) AS share,
       count(*) FILTER (earlier <> app_version) AS switched_in, count(*) - count(earlier) AS first_seen
FROM compared
GROUP BY ALL
