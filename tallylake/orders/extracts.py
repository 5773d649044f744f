"""Order extraction into the lake by full dump, incremental poll or change data capture (CDC).

A dump is simple but stale by the morning. A poll is cheap but misses deletes and intermediate
states. CDC captures every change. All three write JSON lines with the same order columns.
"""

import re
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit

from tallylake.functions.clock import timestamp_lit
from tallylake.orders.versions import (
    ORDER_COLUMNS,
    VERSION_SCHEMA,
    union_versions,
    is_delete,
)
from tallylake.session import create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.files import JSON_LINES, read_files, replace_files
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

EXTRACT_SCHEMA = f"{schemas.ORDER}, deleted boolean"
ROWS_PER_FILE = 50_000


class PollResult(NamedTuple):
    rows: int
    next_mark: datetime | None


def dump_orders(
    source: DataFrame, destination: str, label: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Overwrite the extract named ``label`` with all of ``source`` and return the row count."""
    extract_df = source.select(*ORDER_COLUMNS, lit(False).alias("deleted"))
    folder = extract_folder(destination, label)
    return replace_files(
        extract_df, folder, JSON_LINES, maxRecordsPerFile=rows_per_file
    )


def poll_orders(
    source: DataFrame, destination: str, label: str, watermark: datetime | None = None
) -> PollResult:
    """Extract orders updated strictly after ``watermark``, and store the next poll's watermark.

    ``watermark`` defaults to the stored value; if there is none, all orders are extracted. It
    advances only once the extract is complete, so an interrupted poll is safe to retry. A completed
    poll is not: use a new label for the next one, or it overwrites this extract with later updates.
    """
    spark = source.sparkSession
    watermark_table = StoredTable(
        spark, f"{destination}/.poll-mark", "mark timestamp_ntz"
    )
    watermark = watermark or _read_watermark(watermark_table)
    changed_orders = (
        source.filter(col("updated_at") > timestamp_lit(watermark))
        if watermark
        else source
    )
    row_count = dump_orders(changed_orders, destination, label)
    next_watermark = coalesce(
        F.max("updated_at"), timestamp_lit(watermark) if watermark else lit(None)
    )
    watermark_table.replace(
        read_extract(spark, destination, label).agg(next_watermark.alias("mark"))
    )
    return PollResult(row_count, _read_watermark(watermark_table))


def capture_changes(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Append each change log record exactly once. Each batch reports the changes ``captured``."""
    changes = changes_table(spark, output)
    records = read_stream(spark, source, schemas.ORDER_CHANGES, pace).select(
        *ORDER_COLUMNS,
        is_delete().alias("deleted"),
        "change_seq",
        date_format("logged_at", "yyyy-MM-dd'T'HH").alias("log_hour"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        return {"captured": changes.insert_missing(batch_df.distinct(), batch_id)}

    return run_batches(records, process_batch, state, pace)


def changes_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of captured changes.

    Duplicates share a ``log_hour``, so deduplication only scans that partition.
    """
    schema = f"{VERSION_SCHEMA}, log_hour string"
    key = ["log_hour", "change_seq"]
    return StoredTable(spark, location, schema, key, JSON_LINES, partition="log_hour")


def extract_folder(destination: str, label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
        raise ValueError(f"a label must be a plain folder name, not {label!r}")
    return f"{destination}/{label}"


def read_extract(spark: SparkSession, destination: str, label: str) -> DataFrame:
    """Read a dump or poll extract. Fail on malformed lines to avoid silently losing orders."""
    folder = extract_folder(destination, label)
    return read_files(spark, folder, EXTRACT_SCHEMA, JSON_LINES, mode="FAILFAST")


def read_versions(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read order versions from any mix of dumps, polls, captured changes and ``.parquet`` tables."""

    def read_location(location: str) -> DataFrame:
        if location.rstrip("/").endswith(".parquet"):
            return read_files(spark, location, f"{VERSION_SCHEMA}, op string")
        if not (changes := changes_table(spark, location)).is_new:
            return changes.read()
        return read_files(spark, location, VERSION_SCHEMA, JSON_LINES, mode="FAILFAST")

    return union_versions(*map(read_location, locations))


def order_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order change log into the lake, including deletes and intermediate states."""
    folder = create_work_folder(spark, "change-capture")
    source = table_path(data_dir, "order_changes")
    capture_changes(spark, source, f"{folder}/changes", f"{folder}/state")
    changes = changes_table(spark, f"{folder}/changes").read()
    return changes.select("change_seq", *ORDER_COLUMNS, "deleted")


def _read_watermark(watermark_table: StoredTable) -> datetime | None:
    return None if watermark_table.is_new else watermark_table.read().first().mark
