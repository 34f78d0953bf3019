WITH marked AS (
    SELECT event_time, 'stored' AS kind FROM game_events
    UNION ALL SELECT event_time, 'offered' FROM pending_events
    UNION ALL SELECT event_time, 'known' FROM pending_events SEMI JOIN game_events USING (event_id)
    UNION ALL SELECT event_time, 'new' FROM {{new_events}}
), counted AS (
    SELECT event_time::DATE AS event_date,
           count(*) FILTER (kind = 'stored') AS rows_before,
           count(*) FILTER (kind = 'offered') AS offered,
           count(*) FILTER (kind = 'known') AS already_stored,
           count(*) FILTER (kind = 'new') AS appended
    FROM marked
    GROUP BY ALL
)
SELECT *, offered - already_stored - appended AS repeats, rows_before + appended AS rows_after FROM counted
