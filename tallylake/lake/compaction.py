"""Small-file compaction for completed day partitions.

Each task coalesces small files into one output file, so there is no shuffle. Output is staged next
to the lake's partitions under ``_compaction``, which readers skip. Each partition is then swapped
in with two renames. The old files are never deleted; they stay under ``_compaction`` for the lake's
owner to expire. A run interrupted between the renames is rolled back by the next run.
"""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallylake.session import truncate_lineage, run_concurrently
from tallylake.sources import store
from tallylake.sources.footers import list_files
from tallylake.sources.lakes import detect_day_partition_key, read_lake

TARGET_FILE_BYTES = 256 * 1024 * 1024


def count_files_per_day(spark: SparkSession, lake: str) -> DataFrame:
    """Return ``files`` and ``size_bytes`` for each day partition, as listed at call time."""
    return (
        list_files(spark, lake)
        .groupBy("dt")
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )


def compact_finished_days(
    spark: SparkSession, lake: str, today: date, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions before ``today`` that have more files than needed; return their dates.

    Only one compaction may run on a lake at a time. A partition that receives a new file during
    compaction is left uncompacted.
    """
    _roll_back_interrupted_swaps(spark, lake)
    key = detect_day_partition_key(spark, lake)
    run_dir = f"{lake}/_compaction/{uuid.uuid4().hex}"

    def compact_partition(stats: Row) -> date | None:
        folder = f"{key}={stats.dt}"
        target_files = math.ceil(stats.size_bytes / target_bytes)
        if stats.files <= target_files:
            return None
        # Merge the file schemas to preserve every column, including unexpected ones.
        df = spark.read.parquet(f"{lake}/{folder}", mergeSchema=True)
        df.coalesce(target_files).write.parquet(f"{run_dir}/merged/{folder}")
        return (
            stats.dt
            if _swap_partition(spark, lake, run_dir, folder, stats.files)
            else None
        )

    # Safe to collect: one row per day.
    partition_stats = sorted(
        count_files_per_day(spark, lake).filter(col("dt") < today).collect()
    )
    return [
        day
        for day in run_concurrently(spark, compact_partition, partition_stats)
        if day
    ]


def compact_and_report(spark: SparkSession, lake: str, today: date) -> DataFrame:
    """Compact an event lake, then report daily event totals and file counts before and after."""

    def get_file_counts(name: str) -> DataFrame:
        return count_files_per_day(spark, lake).select("dt", col("files").alias(name))

    files_before = truncate_lineage(get_file_counts("files_before"))
    compact_finished_days(spark, lake, today)
    return (
        read_lake(spark, lake)
        .groupBy("dt")
        .agg(
            (col("dt") < today).alias("compacted"),
            count("*").alias("events"),
            count_distinct("event_id").alias("event_ids"),
            F.sum("amount").alias("amount"),
        )
        .join(files_before, "dt")
        .join(get_file_counts("files_after"), "dt")
    )


def _swap_partition(
    spark: SparkSession, lake: str, run_dir: str, folder: str, files_merged: int
) -> bool:
    live_dir = f"{lake}/{folder}"
    backup_dir = f"{run_dir}/replaced/{folder}"
    store.move(spark, live_dir, backup_dir)
    if store.count_data_files(spark, backup_dir) != files_merged or store.exists(
        spark, live_dir
    ):
        _restore_files(spark, backup_dir, live_dir)
        return False
    store.move(spark, f"{run_dir}/merged/{folder}", live_dir)
    return True


def _roll_back_interrupted_swaps(spark: SparkSession, lake: str) -> None:
    for run_id in store.list_child_names(spark, f"{lake}/_compaction"):
        run_dir = f"{lake}/_compaction/{run_id}"
        for folder in store.list_child_names(spark, f"{run_dir}/merged"):
            if store.exists(spark, f"{run_dir}/replaced/{folder}"):
                _restore_files(
                    spark, f"{run_dir}/replaced/{folder}", f"{lake}/{folder}"
                )


def _restore_files(spark: SparkSession, backup_dir: str, live_dir: str) -> None:
    if not store.exists(spark, live_dir):
        store.move(spark, backup_dir, live_dir)
        return
    # A late writer has recreated the partition directory; preserve its files.
    for name in store.list_child_names(spark, backup_dir):
        store.move(spark, f"{backup_dir}/{name}", f"{live_dir}/{name}")
