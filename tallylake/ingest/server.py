"""The server route: ingest trusted events from internal services without validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallylake.functions.clock import business_day, parse_iso
from tallylake.functions.json_fields import as_string, field, is_present
from tallylake.ingest import landing
from tallylake.session import create_work_folder
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import StreamRun, run_batches

ROUTE = "server"


def event_time(received_at: Column, occurred_at: Column) -> Column:
    """Parse the producer's ``received_at``, falling back to ``occurred_at`` if it is missing."""
    return parse_iso(
        as_string(when(is_present(received_at), received_at).otherwise(occurred_at))
    )


def run_server_route(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    offset_hours: float = 0,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Land server events as is, partitioned by their date at ``offset_hours`` from UTC.

    Entries without a usable timestamp are rejected and stored under their request's date. When
    partitioned by UTC date, ``output`` can be shared with the gateway.
    """
    entries = (
        landing.entries_of(landing.stream_requests(spark, source, ROUTE, pace))
        .withColumn("event_time", event_time(field("receivedAt"), field("occurredAt")))
        .withColumn("reason", when(col("event_time").isNull(), "no_usable_time"))
    )
    partition_date = business_day(coalesce("event_time", "received_at"), offset_hours)
    lines = landing.as_lines(
        entries, {"dt": partition_date}, identity=["insertId", "eventType"]
    )
    return run_batches(
        lines,
        lambda df, batch_id: landing.land_batch(df, output, batch_id),
        state,
        pace,
    )


def read_server_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the entries written by ``run_server_route``, with their UTC and business dates."""
    schema = (
        "insertId variant, eventType variant, receivedAt variant, occurredAt variant"
    )
    return (
        landing.read_landed(spark, output, schema)
        .select(
            "request_id",
            "entry_no",
            as_string(col("insertId")).alias("insert_id"),
            as_string(col("eventType")).alias("event_type"),
            event_time(col("receivedAt"), col("occurredAt")).alias("event_time"),
        )
        .withColumn("dt_utc", col("event_time").cast("date"))
        .withColumn("dt_kst", business_day("event_time"))
    )


def server_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land trusted server events by event time, and return each with its UTC and local date."""
    work_dir = create_work_folder(spark, "server")
    source = table_path(data_dir, "ingest_requests")
    run_server_route(spark, source, f"{work_dir}/events", f"{work_dir}/state")
    return read_server_events(spark, f"{work_dir}/events")
