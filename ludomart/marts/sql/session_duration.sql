SELECT user_id, install_time::DATE AS install_date, platform, country, app_version, utm_campaign,
       s.* EXCLUDE (user_id, session_start)
FROM {{two_gap_sessions}} s JOIN {{user_data}} USING (user_id)
