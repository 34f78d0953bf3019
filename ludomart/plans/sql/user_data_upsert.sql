WITH extended AS {{extended_log}},
earlier AS {{user_data}},
later AS (WITH game_events AS (FROM extended) FROM {{user_data}})
SELECT later.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN earlier = later THEN 'unchanged'
            ELSE 'updated' END AS change
FROM later LEFT JOIN earlier ON earlier.user_id = later.user_id
