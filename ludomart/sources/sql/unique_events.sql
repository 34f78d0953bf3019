-- The events in the default scope, one row per event_id.
SELECT DISTINCT ON (event_id) * FROM {{scoped_events}}
