-- For scenes and for photos: each user's stages from one unlock to the next.
WITH steps AS (
    SELECT kind, user_id, install_date, platform, country, app_version, utm_campaign, event_name,
           count(*) FILTER (event_name = kind) OVER so_far AS stage,
           coalesce(epoch(event_time - lag(event_time) OVER so_far), 0) AS waited
    FROM {{attributed_events}}, (VALUES ('scene_unlock'), ('new_photo')) kinds(kind)
    WHERE event_name = kind OR (event_name = 'battle_finish' AND result = 'win')
    WINDOW so_far AS (PARTITION BY kind, user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (event_name, waited),
       sum(waited)::BIGINT AS time_to_reach,
       count(*) FILTER (event_name <> kind) AS battles
FROM steps
GROUP BY ALL
