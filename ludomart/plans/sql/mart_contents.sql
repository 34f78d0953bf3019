-- Every mart with its place in the refresh, its rows as texts and its control total.
SELECT mart, position, coalesce(contents, []) AS contents, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'user_data', 1, list(m::VARCHAR), sum((app_version <> '')::INTEGER) FROM {{user_data}} m
    UNION ALL
    SELECT 'dau_dashboard', 2, list(m::VARCHAR), sum(dau) FROM {{dau_dashboard}} m
    UNION ALL
    SELECT 'mau_dashboard', 3, list(m::VARCHAR), sum(mau) FROM {{mau_dashboard}} m
    UNION ALL
    SELECT 'wau_dashboard', 4, list(m::VARCHAR), sum(wau) FROM {{wau_dashboard}} m
    UNION ALL
    SELECT 'sticky_factor_dashboard', 5, list(m::VARCHAR), sum(mau) FROM {{sticky_factor_dashboard}} m
    UNION ALL
    SELECT 'retention_dashboard', 6, list(m::VARCHAR), sum(cohort_size) FROM {{retention_dashboard}} m
    UNION ALL
    SELECT 'hourly_tech_monitor', 7, list(m::VARCHAR), sum(active_users) FROM {{hourly_tech_monitor}} m
    UNION ALL
    SELECT 'session_duration', 8, list(m::VARCHAR), sum(session_duration_seconds) FROM {{session_duration}} m
    UNION ALL
    SELECT 'tutorial', 9, list(m::VARCHAR), sum(count) FROM {{tutorial}} m
    UNION ALL
    SELECT 'scene_progression', 10, list(m::VARCHAR), sum(time_to_reach) FROM {{scene_progression}} m
    UNION ALL
    SELECT 'photo_progression', 11, list(m::VARCHAR), sum(time_to_reach) FROM {{photo_progression}} m
    UNION ALL
    SELECT 'battles_progression', 12, list(m::VARCHAR), sum(time_to_reach) FROM {{battles_progression}} m
    UNION ALL
    SELECT 'heroines_by_battle', 13, list(m::VARCHAR), sum(users) FROM {{heroines_by_battle}} m
    UNION ALL
    SELECT 'heroines_upgrades', 14, list(m::VARCHAR), sum(upgrades) FROM {{heroines_upgrades}} m
    UNION ALL
    SELECT 'battle_stat', 15, list(m::VARCHAR), sum(battles) FROM {{battle_stat}} m
) marts(mart, position, contents, total)
