"""Queue wait time and actual worker utilisation, computed from server-side records.

A worker stays busy after its client times out, so only server-side records show the wasted work.
Attempts with missing or out-of-order timestamps are counted but excluded from duration metrics.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tallylake.functions.clock import epoch_micros, to_micros, micros_between
from tallylake.functions.columns import or_zero
from tallylake.operators.occupancy import occupancy_by_minute
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table
from tallylake.traffic.load import deduplicate_requests

_ATTEMPT_KEY = ["call_id", "attempt_no"]


def compute_utilisation_by_minute(
    server_work: DataFrame, request_log: DataFrame
) -> DataFrame:
    """Compute worker utilisation and wasted time per server and non-idle minute.

    Attempts without a start time cannot be bucketed; ``compute_queue_waits`` still counts them.
    """
    started_at = col("started_at")
    finished_at = col("finished_at")
    timeouts = deduplicate_requests(
        request_log.filter(col("outcome") == "timeout"), "outcome"
    )
    intervals = (
        server_work.filter(started_at.isNotNull())
        .distinct()
        .join(timeouts, _ATTEMPT_KEY, "left")
        .withColumns(
            {
                "start": epoch_micros(started_at),
                "end": when(finished_at >= started_at, epoch_micros(finished_at)),
                "is_wasted": col("outcome").isNotNull(),
            }
        )
    )
    capacity_us = col("workers").cast("bigint") * to_micros(timedelta(minutes=1))
    return (
        occupancy_by_minute(intervals, ["server_id", "workers"])
        .withColumnRenamed("peak", "peak_busy")
        .withColumn("utilisation", try_divide(col("busy_us"), capacity_us))
    )


def compute_queue_waits(server_work: DataFrame, request_log: DataFrame) -> DataFrame:
    """Compute queue wait percentiles and the share of total time spent queued, per server."""
    wait_us = _elapsed_micros("arrived_at", "started_at")
    service_us = _elapsed_micros("started_at", "finished_at")
    attempts = (
        deduplicate_requests(server_work, "server_id", "started_at", "finished_at")
        .join(deduplicate_requests(request_log, "arrived_at"), _ATTEMPT_KEY, "left")
        .select(
            "server_id", wait_us.alias("waited"), (wait_us + service_us).alias("stayed")
        )
    )
    report = compute_exact_percentiles(
        truncate_lineage(attempts),
        ["server_id"],
        col("waited") / 1000,
        {"p50_ms": 50, "p99_ms": 99, "worst_ms": 100},
        attempts=count("*"),
        queued=or_zero(
            F.sum(when(col("stayed").isNotNull(), col("waited").cast("double")))
        ),
        in_all=F.sum(col("stayed").cast("double")),
    )
    queue_share = try_divide(col("queued"), col("in_all"))
    return report.withColumn("queue_share", queue_share).drop("queued", "in_all")


def server_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker utilisation and wasted work per server and minute."""
    return compute_utilisation_by_minute(*_read_work_and_log(spark, data_dir))


def queue_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report queue waits per server, to distinguish a worker shortage from slow processing."""
    return compute_queue_waits(*_read_work_and_log(spark, data_dir))


def _read_work_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "server_work"), read_table(
        spark, data_dir, "request_log"
    )


def _elapsed_micros(start: str, end: str) -> Column:
    return when(col(end) >= col(start), micros_between(start, end))
