SELECT mart, len(contents) AS row_count, total FROM {{mart_contents}}
