-- The backlog's rows that the log lacks, each once.
SELECT DISTINCT * FROM pending_events WHERE event_id NOT IN (SELECT event_id FROM game_events)
