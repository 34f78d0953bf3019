WITH purchases AS (
    SELECT row_number() OVER in_order AS purchase_number, paid,
           epoch(lead(event_time) OVER in_order - event_time) AS wait
    FROM (SELECT user_id, event_time, paid, min(event_id) AS event_id
          FROM {{scoped_events}}
          WHERE paid > 0
          GROUP BY user_id, event_time, app_version, payload, paid)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT purchase_number, count(*) AS payers, sum(paid)::DECIMAL(38, 4) AS revenue, count(wait) AS repeaters,
       count(wait) / count(*) AS repeat_rate, avg(wait) AS mean_seconds_to_next
FROM purchases
GROUP BY purchase_number
