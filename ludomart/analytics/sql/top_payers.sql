WITH payers AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, utm_campaign, user_id,
           count(*) AS payments, sum(paid)::DECIMAL(38, 4) AS revenue
    FROM {{attributed_events}}
    WHERE event_name = 'payment_completed'
    GROUP BY ALL
    HAVING sum(paid) > 0
)
SELECT month_start, utm_campaign, row_number() OVER (peers ORDER BY revenue DESC, user_id)::INTEGER AS rank,
       user_id, payments, revenue, revenue::DOUBLE / sum(revenue) OVER peers AS share
FROM payers
WINDOW peers AS (PARTITION BY month_start, utm_campaign)
QUALIFY rank <= 10
