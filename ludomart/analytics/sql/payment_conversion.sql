WITH payments AS (
    SELECT user_id, event_time::DATE AS date, event_name = 'payment_started' AS starts,
           lag(event_name) OVER in_order AS name_before, lead(event_name) OVER in_order AS name_after,
           epoch(event_time - lag(event_time) OVER in_order) AS since,
           epoch(lead(event_time) OVER in_order - event_time) AS until
    FROM {{unique_events}}
    WHERE event_name IN ('payment_started', 'payment_completed')
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
), judged AS (
    SELECT *, starts AND name_after = 'payment_completed' AND until <= 1800 AS converts,
           NOT starts AND (name_before = 'payment_started' AND since <= 1800) IS NOT TRUE AS stray
    FROM payments
), platforms AS (
    SELECT user_id, coalesce(nullif(any_value(platform ORDER BY uses DESC, platform), ''), 'other') AS platform
    FROM (SELECT user_id, platform, count(*) AS uses FROM {{unique_events}} GROUP BY ALL)
    GROUP BY user_id
)
SELECT date, platform, count(*) FILTER (starts) AS started, count(*) FILTER (converts) AS converted,
       count(*) FILTER (stray) AS unmatched_completions, converted / nullif(started, 0) AS conversion,
       avg(until) FILTER (converts) AS mean_seconds
FROM judged JOIN platforms USING (user_id)
GROUP BY date, platform
