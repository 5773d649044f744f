"""Resumable loading of CSV exports of any size in bounded writes, tracked in a ledger.

Each file's rows are numbered and split into fixed-size writes. Writes run in parallel rounds, and
a round is recorded in the ledger once it is fully written to the destination. A failed load resumes
from the interrupted round, even partway through a file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by

from tallylake.functions.columns import int_div
from tallylake.operators.running import with_window_columns, total
from tallylake.orders.csv_load import (
    EXPORTED_ORDER_SCHEMA,
    CSV_SUFFIX,
    is_order_line,
    parse_orders,
)
from tallylake.session import create_work_folder
from tallylake.sources import store
from tallylake.sources.commits import BatchId
from tallylake.sources.files import read_files, write_files
from tallylake.sources.lines import stream_lines
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

WRITE_KEY_SCHEMA = "file_path string, write_no int"
LEDGER_SCHEMA = f"{WRITE_KEY_SCHEMA}, rows_written bigint, first_id bigint, last_id bigint, amount bigint"

_STAGED_SCHEMA = f"{WRITE_KEY_SCHEMA}, line_no bigint, {EXPORTED_ORDER_SCHEMA}"
_ROUND_BITS = 32


def loaded_orders_table(spark: SparkSession, destination: str) -> StoredTable:
    """Return the loaded orders table. Rows include their write key so the ledger can be audited."""
    return StoredTable(
        spark, f"{destination}/orders", f"{EXPORTED_ORDER_SCHEMA}, {WRITE_KEY_SCHEMA}"
    )


def ledger_table(spark: SparkSession, destination: str) -> StoredTable:
    return StoredTable(spark, f"{destination}/ledger", LEDGER_SCHEMA)


def assign_write_numbers(lines: DataFrame, rows_per_write: int) -> DataFrame:
    """Parse orders and assign a per-file ``write_no``. Very large files are numbered in slices."""
    order_lines = lines.filter(is_order_line())
    numbered_lines = with_window_columns(
        order_lines, ["file_path"], ["line_no"], row=total(lit(1))
    )
    write_no = (int_div(col("row") - 1, rows_per_write) + 1).cast("int")
    chunked_lines = numbered_lines.withColumn("write_no", write_no)
    return parse_orders(chunked_lines, "file_path", "write_no", "line_no")


def build_ledger_entries(orders: DataFrame) -> DataFrame:
    return orders.groupBy("file_path", "write_no").agg(
        count("*").alias("rows_written"),
        min_by("id", "line_no").alias("first_id"),
        max_by("id", "line_no").alias("last_id"),
        F.sum(col("amount").cast("decimal(20,0)")).try_cast("bigint").alias("amount"),
    )


def load_with_ledger(
    spark: SparkSession,
    source: str,
    destination: str,
    rows_per_write: int = 1000,
    writes_per_round: int = 1000,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Load new export files in writes of ``rows_per_write`` rows. Batches report their ``writes``.

    Each round includes up to ``writes_per_round`` writes per file. Neither setting can change after
    the first load into a destination. An amount that overflows 64 bits is recorded as null.
    """
    target_table = loaded_orders_table(spark, destination)
    ledger = ledger_table(spark, destination)
    bounds = f"{rows_per_write} rows, {writes_per_round} writes"
    bounds_path = f"{destination}/bounds"
    if not store.exists(spark, bounds_path):
        store.create_if_absent(spark, bounds_path, bounds)
    if store.read_text(spark, bounds_path) != bounds:
        raise ValueError(
            f"{destination} is loaded in {store.read_text(spark, bounds_path)}"
        )

    def process_batch(lines: DataFrame, batch_id: BatchId) -> Counts:
        orders = assign_write_numbers(lines, rows_per_write)
        write_count = 0
        orders = orders.withColumn(
            "round", int_div(col("write_no") - 1, writes_per_round)
        )
        staging_dir = create_work_folder(spark, "rounds")
        write_files(orders, f"{staging_dir}/rows", folders=["round"], spread_by=[])
        for round_no in range(store.count_data_files(spark, f"{staging_dir}/rows")):
            round_df = read_files(
                spark, f"{staging_dir}/rows/round={round_no}", _STAGED_SCHEMA
            )
            round_id = BatchId(
                batch_id.writer, batch_id.number << _ROUND_BITS | round_no
            )
            target_table.append(round_df, round_id, maxRecordsPerFile=rows_per_write)
            write_count += ledger.append(build_ledger_entries(round_df), round_id)
        store.remove_temporary_folder(spark, staging_dir)
        return {"writes": write_count}

    new_lines = stream_lines(spark, source, CSV_SUFFIX, pace)
    return run_batches(new_lines, process_batch, f"{destination}/state", pace)


def csv_write_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV order exports in writes of 1,000 rows, and return the ledger of those writes."""
    destination = create_work_folder(spark, "csv-ledger")
    load_with_ledger(spark, table_path(data_dir, "landing_lines"), destination)
    return ledger_table(spark, destination).read()
