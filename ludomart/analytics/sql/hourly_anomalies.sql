WITH grid AS (
    SELECT time, unnest(['login', 'battle_finish', 'payment_completed']) AS event_name
    FROM range(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) hours(time)
), counted AS (
    SELECT time, event_name, count(event_id) AS events
    FROM grid
    LEFT JOIN (SELECT date_trunc('hour', event_time) AS time, event_name, event_id FROM {{scoped_events}})
        USING (time, event_name)
    GROUP BY ALL
), baselines AS (
    SELECT time + to_days(unnest(range(1, 29))::INTEGER) AS time, event_name, events AS earlier FROM counted
)
SELECT time, event_name, events, avg(earlier) AS baseline_mean, stddev_samp(earlier) AS baseline_sd,
       CASE WHEN min(earlier) < max(earlier) THEN (events - baseline_mean) / baseline_sd END AS z_score
FROM counted JOIN baselines USING (time, event_name)
WHERE time >= TIMESTAMP '2026-03-01'
GROUP BY time, event_name, events
