"""Maintain a dead-letter table of permanently failed outbox events from the workers' log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from tallylake.operators.joins import join_on_keys
from tallylake.outbox.progress import (
    MAX_ATTEMPTS,
    LOG_RECORD_TYPE,
    LOG_RECORD_COLUMNS,
    delivery_progress,
    is_attempt,
    is_success,
    is_client_error,
)
from tallylake.session import cached, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable, default_bucket_count
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

DEAD_LETTERS_SCHEMA = """
    outbox_id bigint, cause string, attempts int, http_status int, failed_at timestamp_ntz,
    delivered_later boolean
"""
_KEY = ["outbox_id"]


def dead_letter_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, DEAD_LETTERS_SCHEMA, _KEY, buckets=default_bucket_count(spark)
    )


def find_permanent_failures(progress_df: DataFrame) -> DataFrame:
    """Return the ``delivery_progress`` rows that hit a client error or exhausted their retries."""
    settled_by = col("settled_by")
    return progress_df.filter(settled_by.isNotNull() & ~is_success(settled_by)).select(
        "outbox_id",
        when(is_client_error(settled_by), "refused")
        .otherwise("exhausted")
        .alias("cause"),
        "attempts",
        settled_by["http_status"].alias("http_status"),
        settled_by["logged_at"].alias("failed_at"),
        col("delivered").alias("delivered_later"),
    )


def collect_dead_letters(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    max_attempts: int = MAX_ATTEMPTS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Stream the delivery log and upsert permanent failures. Batches report ``dead_letters``.

    For delivered events, which are the vast majority, the state stores only the id. For the rest it
    stores the records that determine the outcome rather than a counter, so that replayed log
    records are not double-counted.
    """
    output_table = dead_letter_table(spark, output)
    schema = f"outbox_id bigint, records array<{LOG_RECORD_TYPE}>"
    undelivered_table = StoredTable(
        spark, f"{state}/attempts", schema, _KEY, buckets=default_bucket_count(spark)
    )
    delivered_table = StoredTable(spark, f"{state}/delivered", "outbox_id bigint", _KEY)

    def process_batch(attempts_df: DataFrame, batch_id: BatchId) -> Counts:
        attempts_df = join_on_keys(
            attempts_df, delivered_table.candidates(attempts_df), _KEY, "left_anti"
        )
        history_df = undelivered_table.lookup(attempts_df).select(
            "outbox_id", inline("records")
        )
        is_delivered = is_success(col("settled_by"))
        with cached(
            delivery_progress(attempts_df.unionByName(history_df), max_attempts)
        ) as progress_df:
            dead_letter_count = output_table.upsert(
                find_permanent_failures(progress_df), batch_id
            )
            undelivered_table.upsert(progress_df, batch_id, delete_where=is_delivered)
            delivered_table.append(progress_df.filter(is_delivered), batch_id)
        return {"dead_letters": dead_letter_count}

    log_df = read_stream(spark, source, schemas.DELIVERY_LOG, pace).filter(is_attempt())
    return run_batches(
        log_df.select("outbox_id", *LOG_RECORD_COLUMNS), process_batch, state, pace
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox events that were rejected or exhausted their retries, with the cause."""
    work_dir = create_work_folder(spark, "dead-letters")
    source = table_path(data_dir, "delivery_log")
    collect_dead_letters(spark, source, f"{work_dir}/letters", f"{work_dir}/state")
    return dead_letter_table(spark, f"{work_dir}/letters").read()
