WITH states AS (
    SELECT user_id, event_time, event_id, app_version,
           coalesce(last_value(nullif(platform, '') IGNORE NULLS) OVER so_far, 'other') AS platform,
           coalesce(last_value(nullif(country, '') IGNORE NULLS) OVER so_far, 'other') AS country
    FROM {{unique_events}}
    WINDOW so_far AS (PARTITION BY user_id ORDER BY event_time, event_id)
), changes AS (
    SELECT *, [platform, country, app_version] IS DISTINCT FROM lag([platform, country, app_version])
                  OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS opens
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS period_number
    FROM changes
)
SELECT user_id, period_number, platform, country, app_version, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY period_number) AS valid_to, count(*) AS events
FROM numbered
GROUP BY user_id, period_number, platform, country, app_version
