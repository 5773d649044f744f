WITH requests AS (
    SELECT DISTINCT * FROM request_log
), split AS (
    SELECT *, string_split(app_version || '..', '.')[1:3] AS parts FROM requests
), parsed AS (
    SELECT *, CASE WHEN list_bool_and([regexp_full_match(part, '[0-9]{0,9}') FOR part IN parts])
        THEN [TRY_CAST('0' || part AS INTEGER) FOR part IN parts] END AS v
    FROM split
), clients AS (
    SELECT *, coalesce(channel IN ('beta', 'internal'), false) AS early,
        CASE WHEN v IS NOT NULL THEN false END AS unlisted
    FROM parsed
)
SELECT call_id, attempt_no, array_to_string(v, '.') AS version,
    CASE platform
        WHEN 'ios' THEN v >= [3, 2, 0]
        WHEN 'android' THEN v >= if(early, [3, 4, 0], [3, 5, 0])
        ELSE unlisted
    END AS biometric_login,
    if(platform IN ('ios', 'android'), v >= if(early, [3, 8, 0], [4, 0, 0]), unlisted)
        AS in_app_purchase,
    CASE platform WHEN 'ios' THEN v >= [3, 0, 0] WHEN 'android' THEN v >= [4, 0, 0] ELSE unlisted END
        AS push_rich_media,
    if(platform IN ('ios', 'android', 'web'), v >= [2, 9, 0], unlisted) AS dark_mode,
    if(platform IN ('ios', 'android'), v >= if(early, [4, 7, 0], [5, 0, 0]), unlisted)
        AS offline_cart
FROM clients
