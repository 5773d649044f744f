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
SELECT date_trunc('hour', r.received_at) AS hour_start,
    count(DISTINCT request_id) AS requests,
    count(outcome) AS entries,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'no_event_id') AS no_event_id,
    count(*) FILTER (outcome = 'no_name') AS no_name,
    count(*) FILTER (outcome = 'no_schema_version') AS no_schema_version,
    count(*) FILTER (outcome <> 'accepted') / nullif(count(outcome), 0) AS reject_share
FROM ingest_requests r LEFT JOIN checked USING (request_id)
WHERE r.route = 'collector'
GROUP BY hour_start
