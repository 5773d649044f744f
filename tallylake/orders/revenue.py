"""Revenue from users who viewed the checkout, computed by joining lake events with orders.

Events are immutable but orders are not, so results are only as fresh as the order extracts. Both
sides are aggregated to one row per user before the join, so high-volume accounts cannot skew it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tallylake.defaults import CHECKOUT_VIEW, REPORT_DAY
from tallylake.functions.columns import or_zero, sum_where
from tallylake.operators.joins import KeyFilter
from tallylake.orders.extracts import read_versions
from tallylake.orders.versions import (
    union_versions,
    is_paid,
    get_latest_versions,
    read_snapshot_and_changes,
)
from tallylake.session import truncate_lineage
from tallylake.sources.lakes import read_lake
from tallylake.sources.tables import read_table, table_path


def get_checkout_viewers(events: DataFrame, day: date) -> DataFrame:
    views = events.filter((col("dt") == day) & (col("name") == CHECKOUT_VIEW))
    return views.select("user_id").dropna().distinct()


def paid_orders(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions.drop("created_at")).filter(is_paid())


def revenue_by_day(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return daily checkout viewer counts, their paid order totals and the order data's freshness."""
    viewer_id = when(col("name") == CHECKOUT_VIEW, col("user_id"))
    user_totals = (
        paid_orders(versions)
        .groupBy("user_id")
        .agg(count("*").alias("paid_orders"), F.sum("amount").alias("amount"))
    )
    return (
        events.select("dt", viewer_id.alias("user_id"))
        .distinct()
        .join(user_totals, "user_id", "left")
        .groupBy("dt")
        .agg(count("user_id").alias("viewers"), *_sums("paid_orders", "amount"))
        .withColumn("as_of", versions.agg(F.max("updated_at")).scalar())
    )


def viewer_revenue(
    spark: SparkSession, lake: str, extracts: Sequence[str]
) -> DataFrame:
    """Compute ``revenue_by_day`` from a snapshot and, optionally, any later extracts."""
    return revenue_by_day(read_lake(spark, lake), read_versions(spark, extracts))


def compute_revenue_for_users(users: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row with the count of the distinct ``users`` and their paid order totals.

    Versions are semi-joined on user id to find every order these users ever owned, then on those
    order ids. As long as both key sets are small enough, only those orders are shuffled to find
    their latest version, which may now belong to a different user.
    """
    users = truncate_lineage(users)
    user_filter = KeyFilter(users, ["user_id"])
    order_filter = KeyFilter(
        truncate_lineage(user_filter.matches(versions).select("order_id")), ["order_id"]
    )
    return (
        user_filter.matches(paid_orders(order_filter.matches(versions)))
        .agg(count("*").alias("paid_orders"), *_sums("amount"))
        .select(
            users.agg(count("*")).scalar().alias("viewers"), "paid_orders", "amount"
        )
    )


def compute_freshness_error(
    viewers: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row comparing viewer revenue from the snapshot alone and with changes applied."""
    stale_orders = (
        union_versions(snapshot).filter(is_paid()).withColumn("answer", lit("stale"))
    )
    fresh_orders = paid_orders(union_versions(snapshot, changes)).withColumn(
        "answer", lit("fresh")
    )
    measures = {}
    for variant in ("stale", "fresh"):
        measures[f"{variant}_orders"] = count_if(col("answer") == variant)
        measures[f"{variant}_amount"] = sum_where(col("answer") == variant, "amount")
    user_totals = (
        fresh_orders.unionByName(stale_orders.select(fresh_orders.columns))
        .groupBy("user_id")
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    revenue_gap = col("stale_amount") - col("fresh_amount")
    return (
        viewers.join(user_totals, "user_id", "left")
        .agg(count("*").alias("viewers"), *_sums(*measures))
        .withColumns(
            {
                "gap": revenue_gap,
                "error_pct": try_divide(100.0 * revenue_gap, col("fresh_amount")),
            }
        )
    )


def checkout_viewer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of currently paid orders for each day's checkout viewers."""
    extracts = [
        table_path(data_dir, name) for name in ("order_snapshot", "order_changes")
    ]
    return viewer_revenue(spark, table_path(data_dir, "lake_events"), extracts)


def viewer_list_revenue(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute one day's viewer revenue by filtering current orders to that day's viewers."""
    viewers = get_checkout_viewers(read_table(spark, data_dir, "lake_events"), day)
    return compute_revenue_for_users(
        viewers, union_versions(*read_snapshot_and_changes(spark, data_dir))
    )


def revenue_freshness_error(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Measure the error in one day's viewer revenue when computed from last night's snapshot."""
    viewers = get_checkout_viewers(read_table(spark, data_dir, "lake_events"), day)
    return compute_freshness_error(viewers, *read_snapshot_and_changes(spark, data_dir))


def _sums(*names: str) -> list[Column]:
    return [or_zero(F.sum(name)).alias(name) for name in names]
