"""Ingestion of an external system's CSV order exports in bounded batches.

The exports do not use quoting, so lines are split on every comma: a CSV parser would treat the
fields after a stray quote as one value. Unparseable numbers and timestamps become null, never 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, split, when

from tallylake.functions.clock import parse_iso
from tallylake.functions.columns import with_pushdown_barrier
from tallylake.functions.text import parse_integer
from tallylake.session import create_work_folder
from tallylake.sources.commits import BatchId
from tallylake.sources.lines import stream_lines
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

EXPORTED_ORDER_SCHEMA = """
    id bigint, user_id bigint, sku string, qty int, amount bigint, status string,
    created_at timestamp_ntz
"""
CSV_SUFFIX = ".csv"
BOUNDED_TRIGGER = TriggerConfig(max_bytes=64 * 1024**3)

_FIELD_COUNT = 7
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def is_order_line() -> Column:
    """Check that a line has enough fields and is not a header (which starts with ``i``)."""
    return col("line_text").rlike(rf"\A(?!i)(?:[^,]*+,){{{_FIELD_COUNT - 1}}}")


def parse_orders(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the order columns parsed from ``line_text``."""
    fields = split(regexp_replace("line_text", r"\r\z", ""), ",")
    order_id, user_id, sku, qty, amount, status, created_at = (
        col("cells")[index] for index in range(_FIELD_COUNT)
    )
    return (
        lines.filter(is_order_line())
        .select(*passthrough_cols, with_pushdown_barrier(fields).alias("cells"))
        .select(
            *passthrough_cols,
            parse_integer(order_id).alias("id"),
            parse_integer(user_id).alias("user_id"),
            sku.alias("sku"),
            parse_integer(qty, "int").alias("qty"),
            parse_integer(amount).alias("amount"),
            status.alias("status"),
            when(created_at.rlike(_UTC_TIMESTAMP_PATTERN), parse_iso(created_at)).alias(
                "created_at"
            ),
        )
    )


def exported_orders_table(spark: SparkSession, destination: str) -> StoredTable:
    return StoredTable(spark, f"{destination}/orders", EXPORTED_ORDER_SCHEMA)


def load_exports(
    spark: SparkSession,
    source: str,
    destination: str,
    pace: TriggerConfig = BOUNDED_TRIGGER,
) -> StreamRun:
    """Append orders from new export files. Each batch reports the number of rows ``loaded``.

    A batch is read only after the previous one is stored, so a slow destination applies
    backpressure and a failed write fails the run. Batches contain whole files; use
    ``load_with_ledger`` if a single file is too large for the destination.
    """
    orders = exported_orders_table(spark, destination)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        return {"loaded": orders.append(batch_df, batch_id)}

    lines = stream_lines(spark, source, CSV_SUFFIX, pace, numbered=False)
    return run_batches(parse_orders(lines), process_batch, f"{destination}/state", pace)


def csv_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV order exports into a typed table in bounded batches, and return it."""
    destination = create_work_folder(spark, "csv-orders")
    load_exports(spark, table_path(data_dir, "landing_lines"), destination)
    return exported_orders_table(spark, destination).read()
