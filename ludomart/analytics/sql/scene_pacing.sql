WITH counted AS (
    SELECT *, count(*) FILTER (event_name = 'battle_finish')
                  OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS battles_so_far
    FROM {{attributed_events}}
), unlocks AS (
    SELECT row_number() OVER in_order AS scene_number, epoch(event_time - install_time)::BIGINT AS seconds,
           battles_so_far - lag(battles_so_far, 1, 0) OVER in_order AS battles,
           lead(event_id) OVER in_order IS NULL AS is_last
    FROM counted
    WHERE event_name = 'scene_unlock'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT scene_number, count(*) AS users,
       list_sort(list(seconds))[(50 * users + 99) // 100] AS median_seconds,
       list_sort(list(seconds))[(90 * users + 99) // 100] AS p90_seconds,
       list_sort(list(battles))[(50 * users + 99) // 100] AS median_battles,
       count(*) FILTER (is_last) AS stalled
FROM unlocks
GROUP BY scene_number
