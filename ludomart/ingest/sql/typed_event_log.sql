SELECT * EXCLUDE (received_at, payload) FROM {{typed_events}}
