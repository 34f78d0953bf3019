WITH placed AS (
    SELECT row_number() OVER (ORDER BY user_id, event_time DESC, event_id DESC) AS position,
           user_id, event_id, event_time, event_name
    FROM {{scoped_events}}
)
SELECT *, row_number() OVER oldest_first AS event_number,
       coalesce(epoch(event_time - lag(event_time) OVER oldest_first), 0)::BIGINT AS pause_seconds
FROM placed
WINDOW oldest_first AS (PARTITION BY user_id ORDER BY position DESC)
