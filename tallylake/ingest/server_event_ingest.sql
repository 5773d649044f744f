WITH listed AS (
    SELECT * EXCLUDE (event_texts), unnest(event_texts) AS text,
        CAST(generate_subscripts(event_texts, 1) AS INTEGER) AS entry_no
    FROM ingest_requests WHERE route = 'server'
), entries AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM listed
), timed AS (
    SELECT *, coalesce(doc ->> '$.receivedAt', doc ->> '$.occurredAt') AS iso,
        CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(iso AS TIMESTAMPTZ))) END AS event_time
    FROM entries
)
SELECT request_id, entry_no,
    CASE WHEN json_type(doc, '$.insertId') = 'VARCHAR' THEN doc ->> '$.insertId' END AS insert_id,
    CASE WHEN json_type(doc, '$.eventType') = 'VARCHAR' THEN doc ->> '$.eventType' END
        AS event_type,
    event_time, CAST(event_time AS DATE) AS dt_utc,
    CAST(event_time + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM timed
