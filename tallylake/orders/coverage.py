"""Coverage of each order extraction method, and drift in a replica maintained by polling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallylake.defaults import LAST_DUMP_AT
from tallylake.functions.clock import timestamp_lit
from tallylake.functions.columns import first_matching_condition
from tallylake.orders.versions import (
    union_versions,
    is_delete,
    get_live_orders,
    get_latest_versions,
    read_snapshot_and_changes,
)


def compare_capture_methods(
    snapshot: DataFrame, changes: DataFrame, watermark: datetime
) -> DataFrame:
    """Compare what a full dump, a poll and the change log capture since ``watermark``."""

    def build_method_stats(
        name: str, row_count: Column, order_count: Column, delete_count: Column
    ) -> Column:
        return struct(
            lit(name).alias("method"),
            row_count.alias("rows_captured"),
            order_count.alias("orders_seen"),
            delete_count.cast("bigint").alias("deletes_seen"),
            (row_count - order_count).alias("intermediate_states"),
        )

    dump_count = count("*")
    poll_count = count_if(col("updated_at") > timestamp_lit(watermark))
    versions = union_versions(snapshot, changes).drop(
        "user_id", "status", "amount", "created_at"
    )
    table_summary = get_live_orders(versions).agg(
        array(
            build_method_stats("full_dump", dump_count, dump_count, lit(0)),
            build_method_stats("poll", poll_count, poll_count, lit(0)),
        ).alias("methods")
    )
    log_stats = build_method_stats(
        "change_log", count("*"), count_distinct("order_id"), count_if("deleted")
    )
    log_summary = (
        changes.filter(col("logged_at") > timestamp_lit(watermark))
        .select("change_seq", "order_id", is_delete().alias("deleted"))
        .distinct()
        .agg(array(log_stats).alias("methods"))
    )
    return table_summary.unionByName(log_summary).select(inline("methods"))


def find_replica_drift(
    snapshot: DataFrame, changes: DataFrame, watermark: datetime
) -> DataFrame:
    """Find orders where the snapshot plus one poll from ``watermark`` differs from the live table."""
    state = struct("user_id", "status", "amount")
    snapshot_state = F.max(when(col("change_seq").isNull(), state))
    live_state = when(~col("deleted"), state)
    replica_state = coalesce(
        when(col("updated_at") > timestamp_lit(watermark), live_state), col("dumped")
    )
    issue = first_matching_condition(
        {
            "ghost": col("live").isNull(),
            "absent": col("replica").isNull(),
            "stale": lit(True),
        }
    )
    return (
        get_latest_versions(
            union_versions(snapshot, changes).drop("created_at"), dumped=snapshot_state
        )
        .select("order_id", replica_state.alias("replica"), live_state.alias("live"))
        .filter(~col("replica").eqNullSafe(col("live")))
        .select(
            "order_id",
            issue.alias("issue"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in ("replica", "live")
                for name in ("status", "amount")
            ),
        )
    )


def capture_method_comparison(
    spark: SparkSession, data_dir: str, watermark: datetime = LAST_DUMP_AT
) -> DataFrame:
    """Compare how a full dump, a poll on updated_at and the change log cover one day's changes."""
    return compare_capture_methods(
        *read_snapshot_and_changes(spark, data_dir), watermark
    )


def poll_replica_drift(
    spark: SparkSession, data_dir: str, watermark: datetime = LAST_DUMP_AT
) -> DataFrame:
    """Return the orders that are out of sync in a replica maintained only by polling updated_at."""
    return find_replica_drift(*read_snapshot_and_changes(spark, data_dir), watermark)
