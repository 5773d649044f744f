WITH files AS (
    SELECT file_path, count(*) AS lines, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size
    FROM landing_lines GROUP BY file_path
), starts AS (
    SELECT *, left(file_path, unnest(generate_series(1, length(file_path)))) AS prefix FROM files
)
SELECT prefix, count(*) AS files, CAST(sum(lines) AS BIGINT) AS line_count,
    CAST(sum(size) AS BIGINT) AS total_bytes, min(size) AS smallest_bytes,
    max(size) AS largest_bytes
FROM starts
WHERE ends_with(prefix, '/')
GROUP BY prefix
