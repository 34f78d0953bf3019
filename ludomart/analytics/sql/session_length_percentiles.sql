WITH grouped AS (
    SELECT date_trunc('month', session_start)::DATE AS month_start, platform, count(*) AS sessions,
           list_sort(list(session_duration_seconds)) AS lengths
    FROM {{two_gap_sessions}} JOIN {{user_data}} USING (user_id)
    GROUP BY ALL
)
SELECT month_start, platform, sessions,
       lengths[(50 * sessions + 99) // 100] AS p50,
       lengths[(90 * sessions + 99) // 100] AS p90,
       lengths[(99 * sessions + 99) // 100] AS p99,
       list_avg(lengths) AS mean_seconds
FROM grouped
