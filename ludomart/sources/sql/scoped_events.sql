-- The events in the default scope; paid is the revenue that a row brings.
SELECT *, CASE WHEN event_name = 'payment_completed' THEN coalesce(amount, 0) ELSE 0 END AS paid
FROM {{window_events}}
WHERE app_version >= '0.30.3' AND app_version <> 'dashboards_test'
