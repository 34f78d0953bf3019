-- The pieces between underscores, without the first and the last, have one on both sides.
SELECT install_date, platform, country, app_version, utm_campaign, event_name AS step_name,
       CASE WHEN event_name = 'tutorial'
            THEN TRY_CAST([piece FOR piece IN string_split(step, '_')[2:-2]
                           IF regexp_full_match(piece, '[0-9]+')][-1] AS INTEGER)
            ELSE -1 END AS step,
       count(*) AS count
FROM {{registered_user_events}}
WHERE event_name IN ('registered', 'tutorial')
GROUP BY ALL
