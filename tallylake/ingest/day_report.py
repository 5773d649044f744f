"""Ingest browser and server events into one lake and count them per business day.

The lake is partitioned by UTC date, so a business day spans two partitions. Producer retries
create duplicates; only the first occurrence of each ``insertId`` counts as unique.
"""

import operator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nullif

from tallylake.functions.clock import business_day
from tallylake.functions.json_fields import as_string
from tallylake.ingest import landing
from tallylake.ingest.gateway import run_gateway
from tallylake.ingest.server import event_time, run_server_route
from tallylake.operators.picks import first_per_key
from tallylake.session import truncate_lineage, run_concurrently, create_work_folder
from tallylake.sources.tables import table_path

_GROUP_COLUMNS = ("business_day", "producer_type", "event_type")
_FIELDS = ("insertId", "producerType", "eventType", "receivedAt", "occurredAt")


def count_landed(spark: SparkSession, lake: str, day: date | None = None) -> DataFrame:
    """Count accepted ``events`` and ``unique_events`` per business day, producer and event type.

    Events without an id always count as unique. If ``day`` is given, only its two partitions are
    read, and deduplication is limited to those partitions.
    """
    landed = landing.read_landed(
        spark, lake, ", ".join(f"{name} variant" for name in _FIELDS)
    )
    if day:
        landed = landed.filter(col("dt").between(day - timedelta(days=1), day))
    events = truncate_lineage(
        landed.filter(col("status") == landing.ACCEPTED)
        .select(
            nullif(as_string(col("insertId")), lit("")).alias("insert_id"),
            event_time(col("receivedAt"), col("occurredAt")).alias("at"),
            as_string(col("producerType")).alias("producer_type"),
            as_string(col("eventType")).alias("event_type"),
        )
        .withColumn("business_day", business_day("at"))
    )
    deduped = first_per_key(events.dropna(subset="insert_id"), ["insert_id"], ["at"])
    count_columns = {"events": lit(1), "is_unique": col("insert_id").isNull()}
    counts = (
        events.withColumns(count_columns)
        .unionByName(
            deduped.withColumn("is_unique", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("events").alias("events"),
            count_if("is_unique").alias("unique_events"),
        )
    )
    return counts.filter(col("business_day") == day) if day else counts


def land_and_count(
    spark: SparkSession, requests: str, lake: str, state: str
) -> DataFrame:
    """Land new gateway and server requests in ``lake``, and return the lake's event counts."""
    route_jobs = (
        partial(run_gateway, spark, requests, lake, f"{state}/gateway"),
        partial(run_server_route, spark, requests, lake, f"{state}/server"),
    )
    run_concurrently(spark, operator.call, route_jobs)
    return count_landed(spark, lake)


def gateway_and_server_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unique browser and server events per business day, producer and type."""
    work_dir = create_work_folder(spark, "both-routes")
    requests = table_path(data_dir, "ingest_requests")
    return land_and_count(spark, requests, f"{work_dir}/lake", f"{work_dir}/state")
