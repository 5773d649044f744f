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
)
SELECT request_id, entry_no, outcome, event_id, received_at,
    CASE WHEN outcome = 'accepted' THEN CAST(received_at AS DATE) END AS dt,
    CASE WHEN outcome = 'accepted' THEN CAST(hour(received_at) AS INTEGER) END AS utc_hour
FROM checked
