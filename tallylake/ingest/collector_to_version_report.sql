WITH listed AS (
    SELECT * EXCLUDE (event_texts), unnest(event_texts) AS text,
        CAST(generate_subscripts(event_texts, 1) AS INTEGER) AS entry_no
    FROM ingest_requests WHERE route = 'collector'
), entries AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM listed
), checked AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.eventId') = 'VARCHAR' THEN doc ->> '$.eventId' END AS event_id,
        CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
        CASE
            WHEN coalesce(event_id, '') = '' THEN 'no_event_id'
            WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN coalesce(json_type(doc, '$.schemaVersion'), '')
                NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_schema_version'
            ELSE 'accepted'
        END AS outcome
    FROM entries
), kept AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.schemaVersion') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.schemaVersion' AS INTEGER) END AS schema_version
    FROM checked
    WHERE outcome = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id, entry_no) = 1
)
SELECT schema_version, count(*) AS events,
    count(*) FILTER (json_type(doc, '$.payload.itemId') <> 'NULL') AS with_item_id,
    CAST(coalesce(sum(CASE
        WHEN name <> 'item_viewed' THEN 0
        WHEN schema_version = 1 THEN 1
        WHEN schema_version >= 2 THEN json_array_length(doc, '$.payload.items')
    END), 0) AS BIGINT) AS viewed_items,
    min(received_at) AS first_seen_at
FROM kept
GROUP BY schema_version
