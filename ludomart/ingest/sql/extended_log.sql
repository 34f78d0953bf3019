-- The log once the backlog has been appended.
SELECT * FROM game_events UNION ALL SELECT * FROM {{new_events}}
