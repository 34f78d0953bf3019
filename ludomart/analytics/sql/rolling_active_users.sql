WITH active AS (SELECT DISTINCT user_id, platform, event_time::DATE AS seen FROM {{attributed_events}}),
grid AS (
    SELECT unnest(generate_series(DATE '2026-02-01', DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS date, platform
    FROM (SELECT DISTINCT platform FROM active)
)
SELECT date, grid.platform,
       count(DISTINCT user_id) FILTER (seen = date) AS dau,
       count(DISTINCT user_id) FILTER (seen > date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       dau / nullif(users_30d, 0) AS stickiness
FROM grid LEFT JOIN active ON active.platform = grid.platform AND seen BETWEEN date - 29 AND date
GROUP BY date, grid.platform
