"""Outbox maintenance jobs: stale row sweeps, status updates and retention cleanup."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, greatest, lit

from tallylake.defaults import NOW
from tallylake.functions.clock import timestamp_lit, whole_intervals_between
from tallylake.functions.columns import first_matching_condition
from tallylake.operators.joins import KeyFilter
from tallylake.operators.turns import assign_rounds
from tallylake.outbox.progress import (
    COMPLETED,
    ENQUEUED,
    FAILED,
    PENDING,
    delivery_progress,
    is_enqueue,
    is_success,
)
from tallylake.session import truncate_lineage, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.stored import StoredTable, default_bucket_count
from tallylake.sources.tables import read_table

STALE_AFTER = timedelta(minutes=5)
SWEEP_INTERVAL = timedelta(minutes=5)
SWEEP_BATCH_SIZE = 100
RETENTION = timedelta(days=3)

JOBS_SCHEMA = "outbox_id bigint, job_id string, event_type string, payload string"


def outbox_table(spark: SparkSession, location: str) -> StoredTable:
    schema = schemas.EVENT_OUTBOX
    return StoredTable(
        spark, location, schema, key=["outbox_id"], buckets=default_bucket_count(spark)
    )


def queue_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the job queue table. Job ids are deterministic, so enqueueing is idempotent."""
    return StoredTable(spark, location, JOBS_SCHEMA, key=["outbox_id"])


def job_id() -> Column:
    return concat(lit("outbox-"), col("outbox_id"))


def is_stale(now: datetime, stale_after: timedelta = STALE_AFTER) -> Column:
    """Match rows pending past ``stale_after``, which implies a crash between commit and enqueue."""
    return (col("status") == PENDING) & (
        col("created_at") < timestamp_lit(now - stale_after)
    )


def sweep_stale_rows(
    outbox: StoredTable,
    queue: StoredTable,
    now: datetime,
    stale_after: timedelta = STALE_AFTER,
    batch_size: int = SWEEP_BATCH_SIZE,
) -> DataFrame:
    """Enqueue the stale rows with the lowest ids, mark them as enqueued and return them.

    Jobs are enqueued first. If the sweep stops there, the rows stay pending and are retried.
    """
    stale_rows = outbox.read().filter(is_stale(now, stale_after))
    batch_df = truncate_lineage(stale_rows.orderBy("outbox_id").limit(batch_size))
    queue.insert_missing(batch_df.withColumn("job_id", job_id()))
    outbox.upsert(
        batch_df.withColumns(
            {"status": lit(ENQUEUED), "updated_at": timestamp_lit(now)}
        )
    )
    new_jobs = queue.last_written().select("outbox_id", col("job_id").alias("new_job"))
    return (
        outbox.lookup(batch_df)
        .join(new_jobs, "outbox_id", "left")
        .select(
            "outbox_id",
            "event_type",
            job_id().alias("job_id"),
            col("new_job").isNotNull().alias("newly_queued"),
            "status",
        )
    )


def build_drain_schedule(
    outbox: DataFrame,
    start: datetime,
    interval: timedelta = SWEEP_INTERVAL,
    stale_after: timedelta = STALE_AFTER,
    batch_size: int = SWEEP_BATCH_SIZE,
) -> DataFrame:
    """Assign each pending row to a sweep at or after ``start`` and compute its wait time."""
    first_eligible_round = (
        whole_intervals_between(
            timestamp_lit(start - stale_after), "created_at", interval
        )
        + 1
    )
    pending = outbox.filter(col("status") == PENDING).select(
        "outbox_id", "created_at", greatest(first_eligible_round, lit(0)).alias("ready")
    )
    swept_at = timestamp_lit(start) + col("turn") * lit(interval)
    return assign_rounds(pending, "outbox_id", "ready", batch_size).select(
        "outbox_id",
        (col("turn") + 1).alias("round_no"),
        swept_at.alias("swept_at"),
        whole_intervals_between("created_at", swept_at, timedelta(seconds=1)).alias(
            "waited_s"
        ),
    )


def find_status_changes(outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return updated outbox rows for status changes in the log. Terminal statuses never change."""
    terminal_attempt = col("settled_by")
    new_status = first_matching_condition(
        {
            COMPLETED: is_success(terminal_attempt),
            FAILED: terminal_attempt.isNotNull(),
            ENQUEUED: (col("status") == PENDING) & col("enqueued_at").isNotNull(),
        }
    )
    changed_at = coalesce(terminal_attempt["logged_at"], "enqueued_at")
    in_flight = outbox.filter(~col("status").isin(COMPLETED, FAILED))
    log_records = KeyFilter(in_flight, ["outbox_id"]).candidates(delivery_log)
    return (
        in_flight.join(delivery_progress(log_records), "outbox_id")
        .withColumns({"status": new_status, "updated_at": changed_at})
        .dropna(subset="status")
        .select(outbox.columns)
    )


def merge_statuses(outbox: StoredTable, delivery_log: DataFrame) -> int:
    """Upsert status changes into the outbox and return the number of rows updated."""
    return outbox.upsert(find_status_changes(outbox.read(), delivery_log))


def purge_completed_rows(
    outbox: StoredTable, now: datetime, retention: timedelta = RETENTION
) -> int:
    """Rewrite the outbox without completed rows past retention and return the number deleted.

    Failed rows are retained indefinitely because they are the only evidence of a lost event.
    """
    is_expired = (col("status") == COMPLETED) & (
        col("updated_at") < timestamp_lit(now - retention)
    )
    deleted_count = outbox.read().filter(is_expired).count()
    if deleted_count:
        outbox.replace(outbox.read().filter(~is_expired))
    return deleted_count


def outbox_sweep(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Re-enqueue and return the first batch of stale pending rows."""
    outbox = _create_working_copy(spark, data_dir)
    queue = queue_table(spark, create_work_folder(spark, "queue"))
    enqueued_ids = (
        read_table(spark, data_dir, "delivery_log")
        .filter(is_enqueue())
        .select("outbox_id")
    )
    jobs = outbox.read().join(enqueued_ids.distinct(), "outbox_id", "left_semi")
    queue.replace(jobs.withColumn("job_id", job_id()))
    return sweep_stale_rows(outbox, queue, now)


def outbox_drain_rounds(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report which sweep round recovers each pending outbox row, and when."""
    return build_drain_schedule(read_table(spark, data_dir, "event_outbox"), now)


def outbox_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update outbox statuses from the delivery log and return each row's old and new status."""
    outbox = _create_working_copy(spark, data_dir)
    old_statuses = outbox.read().select("outbox_id", col("status").alias("old_status"))
    merge_statuses(outbox, read_table(spark, data_dir, "delivery_log"))
    return old_statuses.join(
        outbox.read().select("outbox_id", "status", "updated_at"), "outbox_id"
    )


def outbox_cleanup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Purge completed outbox rows past the retention period and return the remaining rows."""
    outbox = _create_working_copy(spark, data_dir)
    purge_completed_rows(outbox, now, retention)
    return outbox.read()


def _create_working_copy(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a writable copy of the outbox, since input tables are read-only."""
    outbox = outbox_table(spark, create_work_folder(spark, "outbox"))
    outbox.replace(read_table(spark, data_dir, "event_outbox"))
    return outbox
