-- The events in the default window that name a user.
SELECT *
FROM {{typed_events}}
WHERE user_id IS NOT NULL
  AND event_time BETWEEN TIMESTAMP '2026-02-01' AND TIMESTAMP '2027-01-01'
