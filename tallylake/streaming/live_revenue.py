"""Incrementally maintain paid order totals per user from the order change stream.

Each change retracts the contribution of the order's previous version and adds that of the new one.
A user's order history is never re-aggregated, regardless of its size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tallylake.orders.extracts import read_versions
from tallylake.orders.merge import find_newer_versions
from tallylake.orders.versions import (
    PAID,
    VERSION_SCHEMA,
    union_versions,
    is_paid,
    get_latest_versions,
)
from tallylake.session import cached, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable, default_bucket_count
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

REVENUE_SCHEMA = "user_id string, paid_orders bigint, amount bigint"


def revenue_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark,
        location,
        REVENUE_SCHEMA,
        key=["user_id"],
        buckets=default_bucket_count(spark),
    )


def track_revenue(
    spark: SparkSession,
    snapshot: str,
    changes: str,
    output: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Bootstrap from the snapshot, then apply changes. Batches report ``users`` and ``orders``."""
    output_table = revenue_table(spark, output)
    # Append-only, so a batch does not rewrite unchanged orders in the affected partitions.
    orders_table = StoredTable(
        spark, f"{state}/orders", VERSION_SCHEMA, key=["order_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        if orders_table.has_applied(batch_id):
            return {}
        with cached(
            find_newer_versions(
                get_latest_versions(orders_table.candidates(batch_df)), batch_df
            )
        ) as updates_df:
            contributions = array(
                _revenue_contribution(struct("*"), 1),
                _revenue_contribution(col("old"), -1),
            )
            deltas_df = updates_df.select(inline(array_compact(contributions)))
            totals_df = _sum_revenue_by_user(
                deltas_df.unionByName(output_table.lookup(deltas_df))
            )
            user_count = output_table.upsert(
                totals_df, batch_id, delete_where=col("paid_orders") == 0
            )
            return {
                "users": user_count,
                "orders": orders_table.append(updates_df, batch_id),
            }

    if orders_table.is_new:
        snapshot_df = read_versions(spark, [snapshot])
        output_table.replace(
            _sum_revenue_by_user(
                snapshot_df.filter(is_paid()).withColumn("paid_orders", lit(1))
            )
        )
        orders_table.replace(snapshot_df)
    stream_df = union_versions(read_stream(spark, changes, schemas.ORDER_CHANGES, pace))
    return run_batches(stream_df, process_batch, state, pace)


def stream_live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid order count and amount per user, net of cancelled, deleted and reassigned orders."""
    work_dir = create_work_folder(spark, "live-revenue")
    snapshot, changes = (
        table_path(data_dir, name) for name in ("order_snapshot", "order_changes")
    )
    track_revenue(spark, snapshot, changes, f"{work_dir}/revenue", f"{work_dir}/state")
    return revenue_table(spark, f"{work_dir}/revenue").read()


def _sum_revenue_by_user(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy("user_id").agg(
        F.sum("paid_orders").alias("paid_orders"), F.sum("amount").alias("amount")
    )


def _revenue_contribution(version: Column, sign: int) -> Column:
    contribution = struct(
        version["user_id"].alias("user_id"),
        lit(sign).alias("paid_orders"),
        (version["amount"] * sign).alias("amount"),
    )
    return when((version["status"] == PAID) & ~version["deleted"], contribution)
