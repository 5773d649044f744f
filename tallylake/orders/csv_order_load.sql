WITH split AS (
    SELECT string_split(regexp_replace(line_text, '\r$', ''), ',') AS cells
    FROM landing_lines
    WHERE ends_with(file_path, '.csv') AND NOT starts_with(line_text, 'i')
)
SELECT
    CASE WHEN regexp_full_match(cells[1], '-?[0-9]+') THEN TRY_CAST(cells[1] AS BIGINT) END
        AS id,
    CASE WHEN regexp_full_match(cells[2], '-?[0-9]+') THEN TRY_CAST(cells[2] AS BIGINT) END
        AS user_id,
    cells[3] AS sku,
    CASE WHEN regexp_full_match(cells[4], '-?[0-9]+') THEN TRY_CAST(cells[4] AS INTEGER) END
        AS qty,
    CASE WHEN regexp_full_match(cells[5], '-?[0-9]+') THEN TRY_CAST(cells[5] AS BIGINT) END
        AS amount,
    cells[6] AS status,
    CASE WHEN regexp_full_match(cells[7], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(cells[7], '%Y-%m-%dT%H:%M:%SZ') END AS created_at
FROM split
WHERE len(cells) >= 7
