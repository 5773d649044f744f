"""Order history built from the latest snapshot and the subsequent change log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tallylake.defaults import LAST_DUMP_AT
from tallylake.functions.clock import timestamp_lit, whole_intervals_between
from tallylake.functions.columns import or_false, or_zero
from tallylake.operators.running import (
    lead_value,
    lag_value,
    with_window_columns,
    total,
)
from tallylake.orders.versions import is_delete, is_paid, read_snapshot_and_changes
from tallylake.session import truncate_lineage, create_work_folder
from tallylake.sources.stored import StoredTable
from tallylake.sources.tables import read_table

HISTORY_SCHEMA = """
    order_id bigint, version_no int, user_id string, status string, amount bigint,
    valid_from timestamp_ntz, valid_to timestamp_ntz, ended_by_delete boolean
"""
_HOUR = timedelta(hours=1)


def build_timeline(
    snapshot: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Union the snapshot rows (null ``change_seq``) with the changes logged after the snapshot."""
    state_cols = ["order_id", "user_id", "status", "amount"]
    snapshot_rows = snapshot.select(
        *state_cols,
        lit(False).alias("deleted"),
        timestamp_lit(snapshot_at).alias("valid_from"),
    )
    change_rows = changes.filter(col("logged_at") > timestamp_lit(snapshot_at)).select(
        *state_cols,
        is_delete().alias("deleted"),
        col("logged_at").alias("valid_from"),
        "change_seq",
    )
    return snapshot_rows.unionByName(change_rows, allowMissingColumns=True)


def build_history_intervals(timeline: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions, each valid until the next version or a delete.

    ``timeline`` is the output of ``build_timeline`` and must not contain duplicates.
    """
    return (
        with_window_columns(
            timeline,
            ["order_id"],
            ["change_seq"],
            version_no=total((~col("deleted")).cast("int")),
            successor=lead_value(struct("valid_from", "deleted")),
        )
        .filter(~col("deleted"))
        .withColumns(
            {
                "valid_to": col("successor.valid_from"),
                "ended_by_delete": or_false("successor.deleted"),
            }
        )
        .drop("successor", "deleted", "change_seq")
    )


def history_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, HISTORY_SCHEMA, key=["order_id", "version_no"])


def rebuild_history(
    history: StoredTable, snapshot: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> int:
    """Overwrite the history from a snapshot and later changes, and return the version count."""
    deduplicated_changes = truncate_lineage(
        changes.drop("created_at", "updated_at").distinct()
    )
    return history.replace(
        build_history_intervals(
            build_timeline(snapshot, deduplicated_changes, snapshot_at)
        )
    )


def paid_orders_by_hour(
    timeline: DataFrame, snapshot_at: datetime, hours: int
) -> DataFrame:
    """Return the paid order count and amount as of the snapshot and each full hour after it.

    Orders contribute deltas only for the hours in which they changed, which avoids generating a row
    per order for every hour.
    """
    effective_hour = -whole_intervals_between(
        "valid_from", timestamp_lit(snapshot_at), _HOUR
    )
    state = struct(
        "change_seq",
        is_paid().cast("bigint").alias("paid_orders"),
        when(is_paid(), col("amount")).otherwise(0).alias("amount"),
    )
    # Both windows hold at most one row per hour.
    order_window = Window.partitionBy("order_id").orderBy("hour")
    global_window = Window.orderBy("hour")
    measures = ("paid_orders", "amount")

    def compute_delta(measure: str) -> Column:
        value = col("state")[measure]
        return (value - lag(value, 1, 0).over(order_window)).alias(measure)

    deltas = (
        timeline.groupBy("order_id", effective_hour.alias("hour"))
        .agg(F.max(state).alias("state"))
        .filter(col("hour") <= hours)
        .withColumn("state", F.max("state").over(order_window))
        .select("hour", *map(compute_delta, measures))
    )
    hour_spine = timeline.sparkSession.range(hours + 1, numPartitions=1).toDF("hour")
    snapshot_error = first("amount").over(global_window) - col("amount")
    return (
        deltas.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            *(
                or_zero(F.sum(F.sum(name)).over(global_window)).alias(name)
                for name in measures
            )
        )
        .select(
            (timestamp_lit(snapshot_at) + col("hour") * lit(_HOUR)).alias("as_of"),
            *measures,
            try_divide(100.0 * snapshot_error, col("amount")).alias(
                "snapshot_error_pct"
            ),
        )
    )


def compute_change_statistics(changes: DataFrame) -> DataFrame:
    """Count each order's changes by operation, replayed rows and status transitions."""
    change_counts = changes.groupBy(
        "order_id", "change_seq", "op", "status", "logged_at"
    ).count()
    operations = {"inserts": "INSERT", "updates": "UPDATE", "deletes": "DELETE"}
    return (
        with_window_columns(
            change_counts,
            ["order_id"],
            ["change_seq"],
            status_before=lag_value("status"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("changes"),
            F.sum(col("count") - 1).alias("replayed_rows"),
            *(count_if(col("op") == op).alias(name) for name, op in operations.items()),
            count_if(col("status") != col("status_before")).alias("status_flips"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def order_history_intervals(
    spark: SparkSession, data_dir: str, snapshot_at: datetime = LAST_DUMP_AT
) -> DataFrame:
    """Write and return the SCD Type 2 order history table for point-in-time queries."""
    history = history_table(spark, create_work_folder(spark, "order-history"))
    rebuild_history(history, *read_snapshot_and_changes(spark, data_dir), snapshot_at)
    return history.read()


def live_orders_by_hour(
    spark: SparkSession,
    data_dir: str,
    snapshot_at: datetime = LAST_DUMP_AT,
    hours: int = 24,
) -> DataFrame:
    """Return paid order totals as of each hour since the snapshot, showing how fast it goes stale."""
    timeline = build_timeline(*read_snapshot_and_changes(spark, data_dir), snapshot_at)
    return paid_orders_by_hour(timeline, snapshot_at, hours)


def order_change_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-order counts of changes, status transitions, deletes and replayed rows."""
    return compute_change_statistics(read_table(spark, data_dir, "order_changes"))
