WITH receipts AS (
    SELECT user_id, count(*) AS events, max(epoch(event_time - received_at))::BIGINT AS lead
    FROM game_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, date_trunc('minute', received_at)
)
SELECT user_id, sum(events)::BIGINT AS events, max(lead) AS offset_seconds
FROM receipts
GROUP BY user_id
HAVING abs(offset_seconds) > 300 AND offset_seconds - list(lead ORDER BY lead DESC)[3] <= 60
