"""Streaming count aggregations, upserted into stored tables as they change.

Neither job sets a watermark, as that would drop late rows. Their state is one small row per hour
and name, or per day and version, so it grows with time rather than with event volume.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallylake.functions.clock import hour_start, parse_iso
from tallylake.functions.json_fields import as_string, field
from tallylake.ingest import archive
from tallylake.session import with_max_shuffle_partitions, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.lines import stream_lines
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_updates

log = logging.getLogger(__name__)

# Spark opens one state store per shuffle partition, and each writes a file on every batch.
STATE_PARTITIONS = 8

HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, name string, events bigint, amount bigint"
)
VERSION_DAYS_SCHEMA = (
    "dt date, schema_version int, events bigint, first_seen_at timestamp_ntz"
)
VERSION_ALERTS_SCHEMA = "schema_version int, first_seen_at timestamp_ntz"


def hourly_counts_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, HOURLY_COUNTS_SCHEMA, key=["hour_start", "name"]
    )


def version_days_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/days", VERSION_DAYS_SCHEMA, key=["dt", "schema_version"]
    )


def version_alerts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/alerts", VERSION_ALERTS_SCHEMA, key=["schema_version"]
    )


def count_hourly(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Aggregate event counts and amounts by hour received and name. Batches report ``changed``."""
    spark = with_max_shuffle_partitions(spark, STATE_PARTITIONS)
    table = hourly_counts_table(spark, output)
    hourly_counts_df = (
        read_stream(spark, source, schemas.LAKE_EVENTS, pace)
        .groupBy(hour_start("received_at").alias("hour_start"), "name")
        .agg(count("*").alias("events"), F.sum("amount").alias("amount"))
    )

    def process_batch(updates_df: DataFrame, batch_id: BatchId) -> Counts:
        return {"changed": table.upsert(updates_df, batch_id)}

    return run_updates(hourly_counts_df, process_batch, state, pace)


def watch_versions(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Count archived events per day and schema version, and record one alert per new version."""
    spark = with_max_shuffle_partitions(spark, STATE_PARTITIONS)
    daily_table = version_days_table(spark, output)
    alerts_table = version_alerts_table(spark, output)
    received_at = parse_iso(as_string(field("receivedAt")))
    lines_df = stream_lines(spark, source, archive.is_archived(), pace, numbered=False)
    daily_counts_df = (
        archive.parse_lines(lines_df)
        .filter(archive.is_event())
        .select(
            archive.schema_version().alias("schema_version"),
            received_at.alias("received_at"),
        )
        .dropna()
        .groupBy(col("received_at").cast("date").alias("dt"), "schema_version")
        .agg(count("*").alias("events"), F.min("received_at").alias("first_seen_at"))
    )

    def process_batch(updates_df: DataFrame, batch_id: BatchId) -> Counts:
        daily_table.upsert(updates_df, batch_id)
        first_seen = F.min("first_seen_at").alias("first_seen_at")
        alert_count = alerts_table.insert_missing(
            updates_df.groupBy("schema_version").agg(first_seen), batch_id
        )
        if alert_count:
            log.warning(
                "%d new schema versions, listed in %s",
                alert_count,
                alerts_table.location,
            )
        return {"alerts": alert_count}

    return run_updates(daily_counts_df, process_batch, state, pace)


def compute_version_shares(daily_counts_df: DataFrame) -> DataFrame:
    """Compute each schema version's share of daily events and flag the day it was first seen."""
    daily_total = F.sum("events").over(Window.partitionBy("dt"))
    first_seen_at = F.min("first_seen_at").over(Window.partitionBy("schema_version"))
    return daily_counts_df.select(
        "dt",
        "schema_version",
        "events",
        (col("events") / daily_total).alias("day_share"),
        first_seen_at.alias("first_seen_at"),
    ).withColumn("is_new", col("first_seen_at").cast("date") == col("dt"))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming event counts and amounts per hour and name, based on server time."""
    work_dir = create_work_folder(spark, "hourly-counts")
    count_hourly(
        spark,
        table_path(data_dir, "lake_events"),
        f"{work_dir}/hours",
        f"{work_dir}/state",
    )
    return hourly_counts_table(spark, f"{work_dir}/hours").read()


def stream_schema_version_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive files and return each schema version's daily share and first-seen time."""
    work_dir = create_work_folder(spark, "version-alerts")
    watch_versions(
        spark, table_path(data_dir, "landing_lines"), work_dir, f"{work_dir}/state"
    )
    return compute_version_shares(version_days_table(spark, work_dir).read())
