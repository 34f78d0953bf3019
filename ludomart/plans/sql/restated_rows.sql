WITH extended AS {{extended_log}},
earlier AS {{mart_contents}},
later AS (WITH game_events AS (FROM extended) FROM {{mart_contents}}),
compared AS (
    SELECT mart, len(earlier.contents) AS rows_before, len(later.contents) AS rows_after,
           list_unique(earlier.contents || later.contents)::BIGINT AS rows_in_either
    FROM earlier JOIN later USING (mart)
)
SELECT mart, rows_before, rows_after,
       rows_in_either - rows_before AS rows_added, rows_in_either - rows_after AS rows_removed
FROM compared
