WITH touches AS (
    SELECT payment.event_id, date_trunc('month', payment.event_time)::DATE AS month_start, payment.paid,
           coalesce(touch.utm_campaign, 'other') AS utm_campaign,
           row_number() OVER (PARTITION BY payment.event_id ORDER BY touch.event_time, touch.event_id) AS place,
           count(*) OVER (PARTITION BY payment.event_id) AS places
    FROM (FROM {{unique_events}} WHERE event_name = 'payment_completed') payment
    LEFT JOIN (FROM {{unique_events}} WHERE event_name = 'registered' AND utm_campaign <> '') touch
      ON touch.user_id = payment.user_id AND (touch.event_time, touch.event_id) < (payment.event_time, payment.event_id)
)
SELECT month_start, utm_campaign, count(DISTINCT event_id) AS payments,
       coalesce(sum(paid) FILTER (place = 1), 0)::DECIMAL(38, 4) AS first_touch_revenue,
       coalesce(sum(paid) FILTER (place = places), 0)::DECIMAL(38, 4) AS last_touch_revenue,
       sum(paid::DOUBLE / places) AS shared_revenue
FROM touches
GROUP BY month_start, utm_campaign
