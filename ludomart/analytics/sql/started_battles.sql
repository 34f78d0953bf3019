-- Every battle start once; finish_time and won are null unless a finish comes next.
SELECT user_id, event_time, event_id, app_version, list_sort(list_distinct(coalesce(heroines, []))) AS team,
       CASE WHEN lead(event_name) OVER in_order = 'battle_finish'
            THEN lead(event_time) OVER in_order END AS finish_time,
       CASE WHEN finish_time IS NOT NULL THEN lead(result) OVER in_order IS NOT DISTINCT FROM 'win' END AS won
FROM {{unique_events}}
WHERE event_name IN ('battle_start', 'battle_finish')
WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
QUALIFY event_name = 'battle_start'
