"""Conversion analysis: the ordered session funnel and checkout attribution for orders."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count_if, lit, when

from tallylake.defaults import CHECKOUT_VIEW, FUNNEL_STEPS
from tallylake.functions.clock import business_day
from tallylake.operators.asof import asof_join
from tallylake.operators.running import running_max, least, with_window_columns
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table

ATTRIBUTION_WINDOW = timedelta(minutes=30)


def compute_ordered_funnel(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count the sessions per business day that reached each of the four ``steps`` in order.

    A single ordered pass is enough. A checkout counts if the latest preceding cart event is no
    earlier than the first view. The other steps are derived from min and max timestamps.
    """
    step = array_position(lit(list(steps)), col("name"))
    step_events = truncate_lineage(
        events.dropna(subset="session_id")
        .select(
            "session_id",
            when(step > 0, coalesce("occurred_at", "received_at")).alias("at"),
            step.alias("step"),
            business_day("received_at").alias("business_day"),
        )
        .distinct()
    )
    view_ts, cart_ts, checkout_ts, purchase_ts = (
        when(col("step") == position, col("at"))
        for position in range(1, len(steps) + 1)
    )
    windowed = with_window_columns(
        step_events,
        ["session_id"],
        ["at", "step"],
        first_view=least(view_ts),
        last_cart=running_max(cart_ts),
    )
    checked_out_at = F.min(when(col("last_cart") >= col("first_view"), checkout_ts))
    step_conditions = {
        "viewed": F.min(view_ts).isNotNull(),
        "carted": F.max(cart_ts) >= F.min(view_ts),
        "checked_out": checked_out_at.isNotNull(),
        "purchased": F.max(purchase_ts) >= checked_out_at,
    }
    return (
        windowed.groupBy("session_id")
        .agg(
            F.min("business_day").alias("business_day"),
            *(condition.alias(name) for name, condition in step_conditions.items()),
        )
        .filter("viewed")
        .groupBy("business_day")
        .agg(*(count_if(name).alias(name) for name in step_conditions))
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def attribute_orders(
    orders: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join each order to its user's latest checkout view in the preceding ``window``, if any."""
    view_cols = ["event_id", "session_id", "device", "referrer"]
    views = events.filter(col("name") == CHECKOUT_VIEW).select(
        "user_id", "received_at", *view_cols
    )
    return asof_join(
        orders.select("order_id", "user_id", "status", "amount", "created_at"),
        views.distinct(),
        ["user_id"],
        left_time="created_at",
        right_time="received_at",
        tolerance=window,
        tie_break=["event_id"],
    ).select(
        "order_id",
        "status",
        "amount",
        *(f"match.{name}" for name in view_cols),
        col("match.received_at").alias("viewed_at"),
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ordered view-to-purchase funnel, to cross-check the analytics tool."""
    return compute_ordered_funnel(read_table(spark, data_dir, "lake_events"))


def order_checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the preceding checkout view, to split revenue by device and referrer."""
    orders = read_table(spark, data_dir, "order_snapshot")
    return attribute_orders(orders, read_table(spark, data_dir, "lake_events"))
