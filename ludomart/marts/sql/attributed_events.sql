-- The events in scope with their user's attributes; the event's own version is version_in_use.
SELECT e.* EXCLUDE (platform, country, utm_campaign, app_version),
       e.app_version AS version_in_use,
       u.* EXCLUDE (user_id),
       u.install_time::DATE AS install_date,
       date_diff('hour', date_trunc('hour', u.install_time), date_trunc('hour', e.event_time)) // 24 AS age
FROM {{scoped_events}} e JOIN {{user_data}} u USING (user_id)
