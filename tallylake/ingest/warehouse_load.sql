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
), firsts AS (
    SELECT * FROM lines WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path, line_no) = 1
)
SELECT event_id, name,
    CASE WHEN json_type(doc, '$.occurredAt') = 'VARCHAR' THEN doc ->> '$.occurredAt' END
        AS occurred_at,
    received_at, schema_version,
    nullif(CAST(json_normalize(doc -> '$.payload') AS VARCHAR), 'null') AS payload
FROM firsts
