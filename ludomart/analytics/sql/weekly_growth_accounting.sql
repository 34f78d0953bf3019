WITH active AS (
    SELECT DISTINCT user_id, utm_campaign, date_trunc('week', event_time)::DATE AS week_start,
           date_trunc('week', event_time) = date_trunc('week', install_time) AS is_first
    FROM {{attributed_events}}
), a_week_later AS (
    SELECT user_id, utm_campaign, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT week_start, utm_campaign,
       count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (NOT is_first AND was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (is_first IS NULL) AS churned_users
FROM active FULL JOIN a_week_later USING (user_id, utm_campaign, week_start)
WHERE week_start <= DATE '2026-12-28'
GROUP BY ALL
