-- All that registered users did in the window, from any client, with the user's attributes.
SELECT e.* EXCLUDE (platform, country, utm_campaign, app_version),
       u.* EXCLUDE (user_id),
       u.install_time::DATE AS install_date
FROM {{window_events}} e JOIN {{user_data}} u USING (user_id)
WHERE u.app_version <> ''
