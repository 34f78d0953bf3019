-- Every log row with its payload fields as typed columns.
WITH parsed AS (
    SELECT *,
           CASE WHEN json_valid(parameters) THEN
               CASE WHEN json_type(parameters) = 'OBJECT' THEN parameters::JSON END
           END AS payload
    FROM game_events
)
SELECT event_id, user_id, event_time, event_name, app_version,
       payload IS NOT NULL AS payload_ok,
       CASE WHEN json_type(payload, '$.platform') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.platform' END AS platform,
       CASE WHEN json_type(payload, '$.country') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.country' END AS country,
       CASE WHEN json_type(payload, '$.get_request.utm_campaign') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.get_request.utm_campaign' END AS utm_campaign,
       CASE WHEN json_type(payload, '$.ab_tests.no_jokers') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.ab_tests.no_jokers' END AS no_jokers,
       CASE WHEN json_type(payload, '$.step') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.step' END AS step,
       CASE WHEN json_type(payload, '$.result') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.result' END AS result,
       CASE WHEN json_type(payload, '$.id') NOT IN ('OBJECT', 'ARRAY')
            THEN payload ->> '$.id' END AS item_id,
       TRY_CAST(regexp_extract(payload ->> '$.amount', '^(-?[0-9]+(\.[0-9]{1,4})?)[0-9]*$', 1)
                AS DECIMAL(18, 4)) AS amount,
       TRY_CAST(regexp_extract(payload ->> '$.final_level', '^-?[0-9]+$') AS INTEGER) AS final_level,
       CASE WHEN json_type(payload, '$.heroines') = 'ARRAY'
            THEN payload ->> '$.heroines[*]' END AS heroines,
       CASE WHEN json_type(payload, '$.round_results') = 'ARRAY'
            THEN TRY_CAST(json_extract(payload, '$.round_results') AS BOOLEAN[]) END AS round_results,
       received_at,
       payload
FROM parsed
