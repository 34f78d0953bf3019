SELECT user_id, ab_jockers AS arm, sum(paid)::DOUBLE AS revenue,
       count(*) FILTER (event_name = 'battle_finish')::DOUBLE AS battles,
       (count(DISTINCT event_time::DATE) >= 2)::DOUBLE AS returned
FROM {{attributed_events}}
GROUP BY ALL
