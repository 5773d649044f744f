"""The stored table of current orders.

Deleted orders are kept as tombstones marked ``deleted``. Otherwise, a late-arriving older version
or a replayed dump would reinsert the order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallylake.orders.extracts import read_versions
from tallylake.orders.versions import (
    ORDER_COLUMNS,
    RECENCY_COLUMNS,
    VERSION_SCHEMA,
    get_latest_versions,
)
from tallylake.session import create_work_folder
from tallylake.sources.stored import StoredTable, default_bucket_count
from tallylake.sources.tables import table_path


def orders_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark,
        location,
        VERSION_SCHEMA,
        key=["order_id"],
        buckets=default_bucket_count(spark),
    )


def find_newer_versions(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each order's latest version if it is missing from ``current`` or newer than its row.

    The existing row, if any, is included as ``old``.
    """
    existing_rows = current.select("order_id", struct("*").alias("old"))
    is_newer = struct(*RECENCY_COLUMNS) > struct(
        *(f"old.{name}" for name in RECENCY_COLUMNS)
    )
    return (
        get_latest_versions(versions)
        .join(existing_rows, "order_id", "left")
        .filter(col("old").isNull() | is_newer)
    )


def merge_orders(spark: SparkSession, snapshot: str, changes: str, target: str) -> int:
    """Upsert a snapshot and a change log into ``target``; return the number of affected orders."""
    orders = orders_table(spark, target)
    versions = read_versions(spark, [snapshot, changes])
    return orders.upsert(find_newer_versions(orders.candidates(versions), versions))


def current_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return non-deleted orders. ``from_log`` flags rows from the change log rather than a dump."""
    live_orders = orders_table(spark, location).read().filter(~col("deleted"))
    return live_orders.select(
        *ORDER_COLUMNS, col("change_seq").isNotNull().alias("from_log")
    )


def order_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the nightly snapshot and the change log into a table of current orders."""
    target = create_work_folder(spark, "orders")
    snapshot, changes = (
        table_path(data_dir, name) for name in ("order_snapshot", "order_changes")
    )
    merge_orders(spark, snapshot, changes, target)
    return current_orders(spark, target)
