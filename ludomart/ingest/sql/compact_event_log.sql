-- For a log that is smaller than one file of the target size.
SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users,
       coalesce(sum(strlen(parameters)), 0)::BIGINT AS payload_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received, 1::BIGINT AS files
FROM game_events
GROUP BY month_start
