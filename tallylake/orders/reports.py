"""Reports on orders per status and per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tallylake.functions.clock import business_day
from tallylake.functions.columns import or_zero
from tallylake.operators.inversions import count_inversions
from tallylake.operators.picks import top_per_key
from tallylake.orders.versions import (
    union_versions,
    get_live_orders,
    read_snapshot_and_changes,
)
from tallylake.sources.tables import read_table

RECENT_ORDERS_LIMIT = 20


def count_by_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy(
        business_day("created_at").alias("business_day"), "status"
    ).agg(count("*").alias("orders"), F.sum("amount").alias("amount"))


def get_latest_orders_per_user(
    orders: DataFrame, limit: int = RECENT_ORDERS_LIMIT
) -> DataFrame:
    newest_first = [desc("created_at"), desc("order_id")]
    return top_per_key(orders, ["user_id"], newest_first, limit).select(
        "user_id", "place", "order_id", "status", "amount", "created_at"
    )


def shrinking_pairs(orders: DataFrame) -> DataFrame:
    """Count inversions per user: order pairs where the higher id has the smaller amount."""
    inversion_counts = count_inversions(orders, ["user_id"], "order_id", "amount")
    return inversion_counts.withColumnsRenamed(
        {"rows": "orders", "inversions": "shrinking_pairs"}
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current order counts and amounts by status and business day of creation."""
    versions = union_versions(*read_snapshot_and_changes(spark, data_dir))
    return count_by_status(get_live_orders(versions.drop("user_id")))


def recent_orders_per_user(
    spark: SparkSession, data_dir: str, limit: int = RECENT_ORDERS_LIMIT
) -> DataFrame:
    """Return each user's most recent orders, up to ``limit``."""
    return get_latest_orders_per_user(
        read_table(spark, data_dir, "order_snapshot"), limit
    )


def repeat_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's order pairs where the later order has the smaller amount."""
    return shrinking_pairs(read_table(spark, data_dir, "order_snapshot"))


def repeat_purchase_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-user counts of order pairs where the later order has the smaller amount."""
    return repeat_purchase_pairs(spark, data_dir).agg(
        count("*").alias("users"),
        *(or_zero(F.sum(name)).alias(name) for name in ("orders", "shrinking_pairs")),
    )
