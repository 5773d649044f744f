WITH docs AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc
    FROM landing_lines WHERE ends_with(file_path, '.jsonl')
), lines AS (
    SELECT *,
        nullif(CASE WHEN json_type(doc, '$.eventId') = 'VARCHAR' THEN doc ->> '$.eventId' END, '')
            AS event_id,
        CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
        CASE WHEN json_type(doc, '$.receivedAt') = 'VARCHAR' THEN doc ->> '$.receivedAt' END
            AS received_at,
        CASE WHEN json_type(doc, '$.schemaVersion') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.schemaVersion' AS INTEGER) END AS schema_version
    FROM docs
), events AS (
    SELECT name, schema_version, count(*) OVER (PARTITION BY name, schema_version) AS group_size,
        CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN doc -> '$.payload' END AS payload
    FROM lines WHERE event_id IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM events
), typed AS (
    SELECT *, json_type(payload, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM fields
)
SELECT name, schema_version, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS events, count(*) / max(group_size) AS share
FROM typed
GROUP BY ALL
