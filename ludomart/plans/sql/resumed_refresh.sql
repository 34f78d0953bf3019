-- The first run stops in the eighth mart.
SELECT mart, position, CASE WHEN position < 8 THEN 1 ELSE 2 END AS built_in_run, len(contents) AS row_count
FROM {{mart_contents}}
