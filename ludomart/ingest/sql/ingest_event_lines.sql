WITH parsed AS (
    SELECT line_id,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM event_lines
), fields AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc, '$.event_id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.event_id' AS BIGINT) END AS event_id,
           CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS user_id,
           TRY_CAST(doc ->> '$.event_time' AS TIMESTAMP) AS event_time,
           CASE WHEN json_type(doc, '$.event_name') = 'VARCHAR' THEN doc ->> '$.event_name' END AS event_name,
           doc ->> '$.app_version' AS app_version,
           doc ->> '$.parameters.platform' AS platform
    FROM parsed
), judged AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN event_id IS NULL OR user_id IS NULL THEN 'bad_id'
                WHEN (strftime(event_time, '%Y-%m-%d %H:%M:%S') = (doc ->> '$.event_time')) IS NOT TRUE
                    THEN 'bad_time'
                WHEN coalesce(event_name, '') = '' THEN 'bad_name'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, judged.status, good.* EXCLUDE (line_id, doc, status)
FROM judged LEFT JOIN (SELECT * FROM judged WHERE status = 'ok') good USING (line_id)
