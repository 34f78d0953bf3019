WITH placed AS (
    SELECT user_id, event_time, row_number() OVER by_time AS place,
           date_diff('minute', lag(event_time) OVER by_time, event_time) AS gap
    FROM {{scoped_events}}
    WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time)
), openers AS (
    SELECT this.user_id, this.place,
           row_number() OVER (PARTITION BY this.user_id ORDER BY this.place) AS session_number
    FROM placed this
    LEFT JOIN placed earlier ON earlier.user_id = this.user_id AND earlier.place = this.place - 1
    WHERE this.place = 1 OR (this.gap > 30 AND earlier.gap < 30)
)
SELECT user_id, session_number, min(event_time) AS session_start,
       epoch(max(event_time) - min(event_time))::BIGINT AS session_duration_seconds,
       count(*) AS events_in_session
FROM placed ASOF JOIN openers USING (user_id, place)
GROUP BY ALL
HAVING max(event_time) > min(event_time)
