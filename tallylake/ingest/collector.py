"""The collector route: apply minimal validation, add a server timestamp, and archive events.

An invalid entry never fails its request, and deduplication is left to the warehouse, so the
route's only state is its stream position.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    struct,
    try_divide,
    when,
)

from tallylake.functions.clock import hour_start, format_iso
from tallylake.functions.columns import first_matching_condition, sum_where
from tallylake.functions.json_fields import (
    as_string,
    field,
    is_filled_string,
    is_number,
)
from tallylake.ingest import landing
from tallylake.operators.batching import assign_batches
from tallylake.session import create_work_folder
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import read_table, table_path
from tallylake.streaming.runner import StreamRun

ROUTE = "collector"
MAX_BATCH_AGE = timedelta(seconds=10)


def reject_reasons() -> dict[str, Column]:
    """Map each reject reason to its condition, in order of precedence."""
    return {
        "no_event_id": ~is_filled_string(field("eventId")),
        "no_name": ~is_filled_string(field("name")),
        "no_schema_version": ~is_number(field("schemaVersion")),
    }


def validate(requests: DataFrame) -> DataFrame:
    """Explode requests into entries and add a reject ``reason``, which is null if valid."""
    return landing.entries_of(requests).withColumn(
        "reason", first_matching_condition(reject_reasons())
    )


def run_collector(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    events_per_file: int = landing.MAX_EVENTS_PER_FILE,
) -> StreamRun:
    """Land collector requests, partitioned by the UTC ``dt`` and ``hour`` they were received.

    With ``pace=LIVE_TRIGGER``, files roll over every 10 seconds or at ``events_per_file`` events,
    whichever comes first.
    """
    received_at = col("received_at")
    lines = landing.as_lines(
        validate(landing.stream_requests(spark, source, ROUTE, pace)),
        folders={
            "dt": received_at.cast("date"),
            "hour": date_format(received_at, "HH"),
        },
        identity=["eventId"],
        stamps={"receivedAt": format_iso(received_at)},
    )
    return landing.land(lines, output, state, pace, events_per_file)


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the validation outcome of each entry written by ``run_collector``."""
    schema = "eventId variant, receivedAt timestamp_ntz, hour int"
    return landing.read_landed(spark, output, schema).select(
        "request_id",
        "entry_no",
        "outcome",
        as_string(col("eventId")).alias("event_id"),
        col("receivedAt").alias("received_at"),
        "dt",
        when(col("outcome") == landing.ACCEPTED, col("hour")).alias("utc_hour"),
    )


def count_rejects(requests: DataFrame) -> DataFrame:
    """Count requests, entries, accepted entries and rejects by reason for each hour."""
    hour = hour_start("received_at").alias("hour_start")
    outcome = col("outcome")
    entry_count = count("outcome")
    validated = validate(requests).select(
        hour, coalesce("reason", lit(landing.ACCEPTED)).alias("outcome")
    )
    outcomes = [landing.ACCEPTED, *reject_reasons()]
    return (
        validated.unionByName(requests.select(hour), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count_if(outcome.isNull()).alias("requests"),
            entry_count.alias("entries"),
            *(count_if(outcome == name).alias(name) for name in outcomes),
            try_divide(count_if(outcome != landing.ACCEPTED), entry_count).alias(
                "reject_share"
            ),
        )
    )


def simulate_buffer_batches(
    requests: DataFrame,
    max_entries: int = landing.MAX_EVENTS_PER_FILE,
    max_age: timedelta = MAX_BATCH_AGE,
) -> DataFrame:
    """Simulate batching ``requests`` through one shared buffer that flushes on size or age.

    ``misfiled`` counts the entries that would land in the wrong hourly partition if each file were
    named after its first event.
    """
    arrivals = requests.select(
        "request_id", "received_at", landing.entry_count().alias("size")
    ).filter(col("size") > 0)
    batched = assign_batches(
        arrivals, "received_at", ["request_id"], "size", max_entries, max_age
    )
    # A batch holds at most max_entries requests, which bounds the window partition size.
    first_request = F.min(struct("received_at", "request_id")).over(
        Window.partitionBy("batch")
    )
    opened_at = col("opening.received_at")
    is_full = F.sum("size") >= max_entries
    closed_at = when(is_full, F.max("received_at")).otherwise(
        F.min(opened_at) + lit(max_age)
    )
    return (
        batched.withColumn("opening", first_request)
        .groupBy("batch")
        .agg(
            F.min("opening.request_id").alias("first_request_id"),
            F.min(opened_at).alias("opened_at"),
            closed_at.alias("closed_at"),
            when(is_full, "size").otherwise("age").alias("cause"),
            count("*").alias("requests"),
            F.sum("size").alias("entries"),
            sum_where(hour_start("received_at") > opened_at, "size").alias("misfiled"),
        )
        .drop("batch")
    )


def collector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, timestamp and land collector events, and return each entry's outcome."""
    work_dir = create_work_folder(spark, "collector")
    source = table_path(data_dir, "ingest_requests")
    run_collector(spark, source, f"{work_dir}/events", f"{work_dir}/state")
    return read_outcomes(spark, f"{work_dir}/events")


def collector_reject_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collector rejects by hour and reason, since producers never read responses."""
    return count_rejects(
        landing.on_route(read_table(spark, data_dir, "ingest_requests"), ROUTE)
    )


def buffer_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate size-or-age batching on recorded traffic; report files and mispartitioned entries."""
    return simulate_buffer_batches(
        landing.on_route(read_table(spark, data_dir, "ingest_requests"), ROUTE)
    )
