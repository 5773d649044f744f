WITH docs AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS doc
    FROM event_outbox WHERE event_type IN ('OrderPlaced', 'OrderCancelled')
), escaped AS (
    SELECT outbox_id, event_type || ':' || array_to_string([
        url_encode(CASE
            WHEN json_type(doc, path) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> path
            WHEN json_type(doc, path) = 'NULL' THEN 'null'
            ELSE 'undefined'
        END)
        FOR path IN if(event_type = 'OrderPlaced', ['$.orderId'], ['$.orderId', '$.reason'])
    ], ':') AS text
    FROM docs
), keys AS (
    SELECT outbox_id, text.replace('%21', '!').replace('%2A', '*').replace('%27', '''')
        .replace('%28', '(').replace('%29', ')') AS full_key
    FROM escaped
), firsts AS (
    SELECT *, length(full_key) <= 160 AS fits, min(outbox_id) OVER (PARTITION BY full_key) AS first
    FROM keys
)
SELECT outbox_id, CASE WHEN fits THEN full_key END AS dedup_key,
    CASE WHEN NOT fits THEN 'too_long' WHEN outbox_id = first THEN 'first' ELSE 'repeat' END
        AS outcome,
    CASE WHEN fits THEN first END AS first_outbox_id
FROM firsts
