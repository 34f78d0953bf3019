WITH finishes AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS battle_number,
           event_time, result,
           coalesce(len(round_results), 0)::INTEGER AS rounds,
           coalesce(len([1 FOR won IN round_results IF won]), 0)::INTEGER AS wins,
           coalesce(len([1 FOR won IN round_results IF NOT won]), 0)::INTEGER AS loses
    FROM {{registered_user_events}}
    WHERE event_name = 'battle_finish'
)
SELECT *, (battle_number >= 3 AND greatest(wins, loses) < 10)::INTEGER AS leaved FROM finishes
