WITH steps AS (
    SELECT DISTINCT user_id, platform,
           CASE WHEN event_name = 'tutorial'
                THEN TRY_CAST([piece FOR piece IN string_split(step, '_')[2:-2]
                               IF regexp_full_match(piece, '[0-9]+')][-1] AS INTEGER)
                ELSE -1 END AS step
    FROM {{attributed_events}}
    WHERE event_name IN ('registered', 'tutorial')
)
SELECT platform, step, users, count(*) FILTER (furthest >= step) AS reached,
       count(*) FILTER (furthest = step) AS stopped, stopped / reached AS drop_rate
FROM (SELECT platform, step, count(*) AS users FROM steps WHERE step IS NOT NULL GROUP BY ALL)
JOIN (SELECT platform, max(step) AS furthest FROM steps GROUP BY platform, user_id) USING (platform)
GROUP BY platform, step, users
