WITH extended AS {{extended_log}},
later AS (WITH game_events AS (FROM extended) FROM {{hourly_tech_monitor}})
SELECT * FROM later WHERE time::DATE BETWEEN DATE '2026-12-20' AND DATE '2026-12-27'
UNION ALL
SELECT * FROM {{hourly_tech_monitor}} WHERE time::DATE NOT BETWEEN DATE '2026-12-20' AND DATE '2026-12-27'
