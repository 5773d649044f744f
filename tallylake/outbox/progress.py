"""Delivery state of each outbox row, derived from queue and worker log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    get,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from tallylake.functions.columns import or_false
from tallylake.operators.picks import top_per_key

PENDING = "PENDING"
ENQUEUED = "ENQUEUED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

MAX_ATTEMPTS = 5

LOG_RECORD_TYPE = (
    "struct<record_seq bigint, step string, http_status int, logged_at timestamp_ntz>"
)
LOG_RECORD_COLUMNS = ("record_seq", "step", "http_status", "logged_at")


def is_enqueue() -> Column:
    return col("step") == "enqueue"


def is_attempt() -> Column:
    return col("step") == "attempt"


def is_delivery() -> Column:
    return is_attempt() & col("http_status").between(200, 299)


def is_success(attempt: Column) -> Column:
    return or_false(attempt["http_status"].between(200, 299))


def is_client_error(attempt: Column) -> Column:
    """Check for a 4xx response, which is never retried because it would fail the same way."""
    return or_false(attempt["http_status"].between(400, 499))


def delivery_progress(
    delivery_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Aggregate the delivery log into one row per outbox id.

    ``enqueued_at`` is the first enqueue time. ``settled_by`` is the first terminal attempt (2xx,
    4xx or the last allowed) and ``attempts`` is its number; both are null until one occurs.
    ``delivered`` is true if any attempt succeeded. ``records`` is the compacted log behind these
    values: merging it with later records gives the same result as processing the full log.
    """
    records = (
        delivery_log.filter(is_enqueue() | is_attempt())
        .select(
            "outbox_id", *LOG_RECORD_COLUMNS, or_false(is_delivery()).alias("delivered")
        )
        .distinct()
    )
    group_columns = ["outbox_id", "step", "delivered"]
    compacted = top_per_key(records, group_columns, ["record_seq"], max_attempts)
    attempt_records = F.filter("records", lambda record: record["step"] == "attempt")
    terminal_flags = transform(
        attempt_records,
        lambda x, i: is_success(x) | is_client_error(x) | (i + 1 == max_attempts),
    )
    return (
        compacted.groupBy("outbox_id")
        .agg(
            sort_array(collect_list(struct(*LOG_RECORD_COLUMNS))).alias("records"),
            min_by("logged_at", when(is_enqueue(), col("record_seq"))).alias(
                "enqueued_at"
            ),
            bool_or("delivered").alias("delivered"),
        )
        .withColumn(
            "attempts", nullif(array_position(terminal_flags, True), lit(0)).cast("int")
        )
        .withColumn("settled_by", get(attempt_records, col("attempts") - 1))
    )
