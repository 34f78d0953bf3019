WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, event_name, received_at, payload FROM {{typed_events}}
), members(place, path, value) AS (
    SELECT place, NULL::VARCHAR, payload FROM numbered
    UNION ALL
    SELECT place, concat_ws('.', path, entry.key), coalesce(entry.value, 'null'::JSON)
    FROM (SELECT place, path, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS entry
          FROM members
          WHERE json_type(value) = 'OBJECT')
), fields AS (
    SELECT place, path,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(json_type(value))
                ELSE 'number' END AS json_type
    FROM members
    WHERE path IS NOT NULL
    UNION
    SELECT place, '', 'unreadable' FROM numbered WHERE payload IS NULL
)
SELECT event_name, path, json_type, count(*) AS events,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM fields JOIN numbered USING (place)
GROUP BY ALL
