WITH described(mart, name) AS (
    SELECT 'user_data', column_name FROM (DESCRIBE FROM {{user_data}})
    UNION ALL
    SELECT 'dau_dashboard', column_name FROM (DESCRIBE FROM {{dau_dashboard}})
    UNION ALL
    SELECT 'mau_dashboard', column_name FROM (DESCRIBE FROM {{mau_dashboard}})
    UNION ALL
    SELECT 'wau_dashboard', column_name FROM (DESCRIBE FROM {{wau_dashboard}})
    UNION ALL
    SELECT 'sticky_factor_dashboard', column_name FROM (DESCRIBE FROM {{sticky_factor_dashboard}})
    UNION ALL
    SELECT 'retention_dashboard', column_name FROM (DESCRIBE FROM {{retention_dashboard}})
    UNION ALL
    SELECT 'hourly_tech_monitor', column_name FROM (DESCRIBE FROM {{hourly_tech_monitor}})
    UNION ALL
    SELECT 'session_duration', column_name FROM (DESCRIBE FROM {{session_duration}})
    UNION ALL
    SELECT 'tutorial', column_name FROM (DESCRIBE FROM {{tutorial}})
    UNION ALL
    SELECT 'scene_progression', column_name FROM (DESCRIBE FROM {{scene_progression}})
    UNION ALL
    SELECT 'photo_progression', column_name FROM (DESCRIBE FROM {{photo_progression}})
    UNION ALL
    SELECT 'battles_progression', column_name FROM (DESCRIBE FROM {{battles_progression}})
    UNION ALL
    SELECT 'heroines_by_battle', column_name FROM (DESCRIBE FROM {{heroines_by_battle}})
    UNION ALL
    SELECT 'heroines_upgrades', column_name FROM (DESCRIBE FROM {{heroines_upgrades}})
    UNION ALL
    SELECT 'battle_stat', column_name FROM (DESCRIBE FROM {{battle_stat}})
), states AS (
    SELECT 'refreshed' AS state, * FROM {{mart_totals}}
    UNION ALL
    SELECT 'updated', * FROM {{mart_totals_with_backlog}}
)
SELECT state, mart, string_agg(name, ',' ORDER BY name) AS column_names, row_count, total
FROM states JOIN described USING (mart)
GROUP BY ALL
