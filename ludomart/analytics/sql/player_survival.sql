WITH lives AS (
    SELECT utm_campaign, (max(event_time)::DATE - min(event_time)::DATE)::INTEGER AS lifetime_days,
           max(event_time)::DATE <= DATE '2026-12-17' AS gone,
           count(*) OVER (PARTITION BY utm_campaign ORDER BY lifetime_days DESC) AS at_risk
    FROM {{attributed_events}}
    GROUP BY user_id, utm_campaign
), steps AS (
    SELECT utm_campaign, lifetime_days, at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lives
    GROUP BY ALL
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY utm_campaign ORDER BY lifetime_days) AS survival
FROM steps
