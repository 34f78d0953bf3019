-- The daily mart of the log with its backlog.
WITH extended AS {{extended_log}}
SELECT * FROM (WITH game_events AS (FROM extended) FROM {{dau_dashboard}})
