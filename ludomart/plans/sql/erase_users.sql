-- The totals of the log and of a full refresh, before and after the requested accounts are taken out.
WITH remaining AS (FROM game_events ANTI JOIN erasure_requests USING (user_id)),
earlier AS (
    FROM {{mart_totals}}
    UNION ALL SELECT 'game_events', count(*), count(DISTINCT user_id) FROM game_events),
later AS (
    FROM (WITH game_events AS (FROM remaining) FROM {{mart_totals}})
    UNION ALL SELECT 'game_events', count(*), count(DISTINCT user_id) FROM remaining)
SELECT mart AS table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.total AS total_before, later.total AS total_after
FROM earlier JOIN later USING (mart)
