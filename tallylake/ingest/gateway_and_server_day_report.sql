WITH listed AS (
    SELECT * EXCLUDE (event_texts), unnest(event_texts) AS text,
        CAST(generate_subscripts(event_texts, 1) AS INTEGER) AS entry_no
    FROM ingest_requests WHERE route IN ('gateway', 'server')
), entries AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM listed
), read AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.insertId') = 'VARCHAR' THEN doc ->> '$.insertId' END AS id,
        CASE WHEN json_type(doc, '$.eventType') = 'VARCHAR' THEN doc ->> '$.eventType' END AS kind,
        CASE WHEN json_type(doc, '$.sourceApp') = 'VARCHAR' THEN doc ->> '$.sourceApp' END AS app,
        CASE WHEN json_type(doc, '$.occurredAt') = 'VARCHAR' THEN doc ->> '$.occurredAt' END AS iso,
        CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(iso AS TIMESTAMPTZ))) END AS occurred_at
    FROM entries
), checked AS (
    SELECT *,
        CASE
            WHEN regexp_matches(lower(user_agent), 'bot|crawler|spider|headless') THEN 'bot'
            WHEN coalesce(origin, '') NOT IN ('https://example.com', 'https://www.example.com')
                THEN 'origin'
        END AS refusal,
        CASE
            WHEN NOT regexp_full_match(lower(coalesce(id, '')),
                '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
                THEN 'insert_id'
            WHEN length(regexp_replace(coalesce(kind, ''), '[\x{10000}-\x{10FFFF}]', '..', 'g'))
                NOT BETWEEN 1 AND 64 THEN 'event_type'
            WHEN coalesce(app, '') = '' THEN 'source_app'
            WHEN coalesce(json_type(doc, '$.schemaVersion'), '')
                NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'schema_version'
            WHEN occurred_at IS NULL THEN 'bad_time'
            WHEN occurred_at > received_at + INTERVAL 5 MINUTE THEN 'future'
            WHEN length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 32768
                THEN 'too_large'
        END AS flaw
    FROM read WHERE route = 'gateway'
), decided AS (
    SELECT *, coalesce(
        refusal,
        CASE WHEN count(*) FILTER (refusal IS NULL AND flaw IS NULL) OVER earlier >= 40
            THEN 'quota' END,
        flaw,
        'accepted'
    ) AS outcome
    FROM checked
    WINDOW earlier AS (
        PARTITION BY device_id ORDER BY received_at, request_id, entry_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), trusted AS (
    SELECT doc, coalesce(doc ->> '$.receivedAt', doc ->> '$.occurredAt') AS iso
    FROM entries WHERE route = 'server'
), accepted AS (
    SELECT doc, received_at AS moment FROM decided WHERE outcome = 'accepted'
    UNION ALL
    SELECT doc, make_timestamp(epoch_us(TRY_CAST(iso AS TIMESTAMPTZ))) FROM trusted
    WHERE regexp_full_match(iso, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
), landed AS (
    SELECT moment, CAST(moment + INTERVAL 9 HOUR AS DATE) AS business_day,
        CASE WHEN json_type(doc, '$.insertId') = 'VARCHAR' THEN doc ->> '$.insertId' END AS id,
        CASE WHEN json_type(doc, '$.producerType') = 'VARCHAR' THEN doc ->> '$.producerType' END
            AS producer_type,
        CASE WHEN json_type(doc, '$.eventType') = 'VARCHAR' THEN doc ->> '$.eventType' END
            AS event_type
    FROM accepted WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY moment, producer_type NULLS FIRST, event_type NULLS FIRST
    ) AS arrival
    FROM landed
)
SELECT business_day, producer_type, event_type, count(*) AS events,
    count(*) FILTER (arrival = 1 OR coalesce(id, '') = '') AS unique_events
FROM numbered GROUP BY business_day, producer_type, event_type
