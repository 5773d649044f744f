"""The warehouse events table, keyed by event id.

Inserts are first-write-wins, so producer retries and file reloads are idempotent. A warehouse
directory contains ``events``, a ``quarantine`` table of malformed lines, and the loader's ``state``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    struct,
    try_parse_json,
    when,
)

from tallylake.functions.clock import parse_iso
from tallylake.functions.columns import sum_where
from tallylake.functions.json_fields import (
    as_array,
    as_integer,
    as_string,
    exact_json,
    field,
    is_present,
    member,
)
from tallylake.ingest import archive, landing
from tallylake.ingest.collector import run_collector
from tallylake.operators.picks import first_per_key
from tallylake.session import cached, truncate_lineage, create_work_folder
from tallylake.sources.commits import BatchId
from tallylake.sources.lines import read_lines, stream_lines
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

EVENTS_SCHEMA = """
    event_id string, name string, occurred_at string, received_at string, schema_version int,
    payload string, file_path string
"""
QUARANTINE_SCHEMA = "file_path string, line_no bigint, broken_text string"


def events_table(spark: SparkSession, warehouse: str) -> StoredTable:
    return StoredTable(spark, f"{warehouse}/events", EVENTS_SCHEMA, key=["event_id"])


def quarantine_table(spark: SparkSession, warehouse: str) -> StoredTable:
    return StoredTable(
        spark, f"{warehouse}/quarantine", QUARANTINE_SCHEMA, key=archive.FILE_ORDER
    )


def to_warehouse_rows(lines: DataFrame) -> DataFrame:
    """Parse lines into the warehouse schema, with an ``arrival`` sort key and any ``broken_text``.

    Arrival order follows file path order. Collector files have random names, so their lines are
    ordered by the collector's timestamp and lineage fields instead.
    """
    lineage = (
        as_integer(member(field(landing.LINEAGE), key))
        for key in ("requestId", "entryNo")
    )
    collector_order = struct(as_string(field("receivedAt")), *lineage)
    payload = exact_json("line_text", lambda fields: fields["payload"])
    return archive.parse_lines(lines).select(
        "event_id",
        as_string(field("name")).alias("name"),
        as_string(field("occurredAt")).alias("occurred_at"),
        as_string(field("receivedAt")).alias("received_at"),
        archive.schema_version().alias("schema_version"),
        when(is_present(field("payload")), payload).alias("payload"),
        *archive.FILE_ORDER,
        struct(
            when(archive.is_collected(), collector_order), *archive.FILE_ORDER
        ).alias("arrival"),
        when(archive.is_broken(), col("line_text")).alias("broken_text"),
    )


def insert_events(
    events: StoredTable, df: DataFrame, batch_id: BatchId | None = None
) -> int:
    """Insert the earliest-arriving row of ``df`` for each event id not already in the table."""
    candidates = df.filter(archive.is_event()).drop("line_no", "broken_text")
    return events.insert_missing(
        first_per_key(candidates, ["event_id"], ["arrival"]), batch_id
    )


def load_archive(
    spark: SparkSession,
    source: str,
    warehouse: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Incrementally load the archive files added since the last run.

    Each batch reports counts of ``inserted`` events and ``quarantined`` lines.
    """
    lines = stream_lines(spark, source, archive.is_archived(), pace)
    events = events_table(spark, warehouse)
    quarantine = quarantine_table(spark, warehouse)

    def process_batch(df: DataFrame, batch_id: BatchId) -> Counts:
        with cached(df):
            return {
                "inserted": insert_events(events, df, batch_id),
                "quarantined": quarantine.insert_missing(
                    df.dropna(subset="broken_text"), batch_id
                ),
            }

    return run_batches(
        to_warehouse_rows(lines), process_batch, f"{warehouse}/state", pace
    )


def reload_archive(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Reload the entire archive, and return inserted and skipped event counts per file."""
    events = events_table(spark, warehouse)
    parsed = truncate_lineage(
        to_warehouse_rows(read_lines(spark, source, archive.is_archived()))
    )
    insert_events(events, parsed)
    inserted = events.last_written().select("file_path", lit(True).alias("added"))
    return (
        parsed.select("file_path", "event_id")
        .unionByName(inserted, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(count("event_id").alias("events"), count("added").alias("inserted"))
        .withColumn("skipped", col("events") - col("inserted"))
    )


def build_version_report(events: DataFrame) -> DataFrame:
    """Compare the count of events with an ``itemId`` to actual item views, per schema version."""
    version = col("schema_version")
    payload = col("payload")
    item_count = array_size(as_array(member(payload, "items")))
    viewed_items = when(version == 1, 1).when(version >= 2, item_count)
    return (
        events.withColumn("payload", try_parse_json("payload"))
        .groupBy(version)
        .agg(
            count("*").alias("events"),
            count_if(is_present(member(payload, "itemId"))).alias("with_item_id"),
            sum_where(col("name") == archive.ITEM_VIEWED, viewed_items).alias(
                "viewed_items"
            ),
            F.min(parse_iso("received_at")).alias("first_seen_at"),
        )
    )


def collect_and_report(spark: SparkSession, requests: str, root: str) -> DataFrame:
    """Collect new requests, archive and load them under ``root``, and report per schema version."""
    archive_path = f"{root}/archive"
    warehouse = f"{root}/warehouse"
    run_collector(spark, requests, archive_path, f"{root}/collector-state")
    load_archive(spark, archive_path, warehouse)
    return build_version_report(events_table(spark, warehouse).read())


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a warehouse table deduplicated by event id, and return the table."""
    warehouse = create_work_folder(spark, "warehouse")
    load_archive(spark, table_path(data_dir, "landing_lines"), warehouse)
    return events_table(spark, warehouse).read().drop("file_path")


def collector_to_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, archive and load end to end, then count events and viewed items per version."""
    requests = table_path(data_dir, "ingest_requests")
    return collect_and_report(
        spark, requests, create_work_folder(spark, "collect-and-report")
    )
