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
)
SELECT file_path, count(*) AS line_count, count(event_id) AS events,
    count(*) FILTER (line_text = '') AS empty_lines,
    count(*) FILTER (line_text <> '' AND event_id IS NULL) AS broken_lines,
    count(event_id) FILTER (NOT coalesce(contains(
        file_path, '/dt=' || received_at[1:10] || '/hour=' || received_at[12:13] || '/'
    ), false)) AS misfiled_events
FROM lines
GROUP BY file_path
