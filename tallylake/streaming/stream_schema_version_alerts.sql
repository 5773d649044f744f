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
), timed AS (
    SELECT schema_version,
        CASE WHEN regexp_full_match(received_at, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(received_at AS TIMESTAMPTZ))) END AS seen_at
    FROM lines WHERE event_id IS NOT NULL AND schema_version IS NOT NULL
), days AS (
    SELECT CAST(seen_at AS DATE) AS dt, schema_version, count(*) AS events, min(seen_at) AS earliest
    FROM timed WHERE seen_at IS NOT NULL GROUP BY ALL
)
SELECT dt, schema_version, events, events / sum(events) OVER (PARTITION BY dt) AS day_share,
    min(earliest) OVER (PARTITION BY schema_version) AS first_seen_at,
    CAST(first_seen_at AS DATE) = dt AS is_new
FROM days
