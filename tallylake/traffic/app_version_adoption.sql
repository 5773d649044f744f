WITH requests AS (
    SELECT DISTINCT * FROM request_log WHERE attempt_no = 1
), split AS (
    SELECT *, string_split(app_version || '..', '.')[1:3] AS parts FROM requests
), parsed AS (
    SELECT *, CASE WHEN list_bool_and([regexp_full_match(part, '[0-9]{0,9}') FOR part IN parts])
        THEN [TRY_CAST('0' || part AS INTEGER) FOR part IN parts] END AS v
    FROM split
), counts AS (
    SELECT platform, v, count(*) AS calls FROM parsed GROUP BY platform, v
)
SELECT platform, array_to_string(v, '.') AS version, calls, (
    SELECT sum(o.calls) FILTER (o.v >= c.v) / sum(o.calls)
    FROM counts o
    WHERE o.platform IS NOT DISTINCT FROM c.platform AND o.v IS NOT NULL AND c.v IS NOT NULL
) AS share_at_least
FROM counts c
