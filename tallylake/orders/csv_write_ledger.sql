WITH split AS (
    SELECT file_path, line_no, string_split(line_text, ',') AS cells
    FROM landing_lines
    WHERE ends_with(file_path, '.csv') AND NOT starts_with(line_text, 'i')
), numbered AS (
    SELECT file_path, line_no,
        (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1) // 1000 + 1 AS write_no,
        CASE WHEN regexp_full_match(cells[1], '-?[0-9]+') THEN TRY_CAST(cells[1] AS BIGINT) END
            AS id,
        CASE WHEN regexp_full_match(cells[5], '-?[0-9]+') THEN TRY_CAST(cells[5] AS BIGINT) END
            AS amount
    FROM split WHERE len(cells) >= 7
)
SELECT file_path, CAST(write_no AS INTEGER) AS write_no, count(*) AS rows_written,
    first(id ORDER BY line_no) AS first_id, last(id ORDER BY line_no) AS last_id,
    TRY_CAST(sum(amount) AS BIGINT) AS amount
FROM numbered GROUP BY file_path, write_no
