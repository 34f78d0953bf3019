SELECT heroine, app_version, count(*) AS picks, count(finish_time) AS battles, count(*) FILTER (won) AS wins,
       avg(won::INTEGER) AS win_rate, avg(epoch(finish_time - event_time)) AS mean_seconds
FROM (SELECT *, unnest(CASE WHEN team = [] THEN ['_none'] ELSE team END) AS heroine FROM {{started_battles}})
GROUP BY ALL
