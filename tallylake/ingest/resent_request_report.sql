WITH batches AS (
    SELECT route, len(event_texts) AS entries, count(*) - 1 AS resends,
        CAST(min(received_at) AS DATE) AS dt,
        epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span_us
    FROM ingest_requests WHERE len(event_texts) > 0
    GROUP BY route, device_id, event_texts
)
SELECT route, dt, count(*) AS batches, CAST(sum(resends) AS BIGINT) AS resends,
    CAST(sum(resends * entries) AS BIGINT) AS resent_entries, max(span_us) AS latest_resend_us
FROM batches GROUP BY route, dt
