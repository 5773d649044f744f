"""Lightweight models for order cancellation risk, purchase propensity and hourly event volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    lit,
    max_by,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from tallylake.defaults import LAST_DUMP_AT, NOW, PURCHASE
from tallylake.functions.clock import (
    business_day,
    to_micros,
    micros_between,
    timestamp_lit,
    whole_intervals_between,
)
from tallylake.functions.columns import or_false
from tallylake.insights.logistic import (
    Feature,
    cross_fit,
    fit,
    signed_log,
    target_encode,
)
from tallylake.operators.picks import first_per_key
from tallylake.orders.versions import CANCELED, PAID, read_snapshot_and_changes
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table

PROPENSITY_CUTOFF = NOW - timedelta(days=3)
FORECAST_START = NOW - timedelta(days=2)

_SESSION_FEATURES = ("referrer", "device", "name")
_TYPICAL_DURATION_MS = 2500
_HOUR = timedelta(hours=1)


def predict_cancel_risk(
    snapshot: DataFrame, changes: DataFrame, dumped_at: datetime
) -> DataFrame:
    """Predict each paid order's risk of cancellation after the dump from its amount and age.

    Predictions are out-of-fold: each order is scored by a model that was not trained on it.
    """
    labels = (
        changes.filter(col("logged_at") > timestamp_lit(dumped_at))
        .groupBy("order_id")
        .agg(max_by(col("status") == CANCELED, "change_seq").alias("canceled"))
    )
    orders = truncate_lineage(
        snapshot.filter(col("status") == PAID)
        .join(labels, "order_id", "left")
        .select(
            "order_id", "amount", "created_at", or_false("canceled").alias("canceled")
        )
    )
    age_in_days = micros_between("created_at", timestamp_lit(dumped_at)) / to_micros(
        timedelta(days=1)
    )
    features = [
        Feature(signed_log("amount"), 0.125),
        Feature(signed_log(age_in_days), 0.125),
    ]
    risk = cross_fit(orders, features, "canceled", key="order_id")
    return orders.select("order_id", "canceled", risk.alias("risk"))


def predict_purchase_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the purchase probability of sessions that start at or after ``cutoff``.

    Features come from each session's first event. Training features and labels use only rows
    received before ``cutoff``.
    """
    is_purchase = col("name") == PURCHASE
    in_training = col("received_at") < timestamp_lit(cutoff)
    input_cols = [
        "session_id",
        "received_at",
        "event_id",
        "duration_ms",
        *_SESSION_FEATURES,
    ]
    sessions = truncate_lineage(
        first_per_key(
            events.dropna(subset="session_id").select(input_cols),
            ["session_id"],
            ["received_at", "event_id"],
            purchased=bool_or(is_purchase),
            label=bool_or(when(in_training, is_purchase)),
        ).drop("event_id")
    )
    sessions = target_encode(sessions, _SESSION_FEATURES, "label", key="session_id")
    dwell = signed_log(coalesce("duration_ms", lit(_TYPICAL_DURATION_MS)))
    features = [
        *(Feature(col(name), 0.0625) for name in _SESSION_FEATURES),
        Feature(dwell, 0.5),
    ]
    propensity = fit(sessions.filter(in_training), features, "label")
    return sessions.filter(~in_training).select(
        "session_id",
        col("received_at").alias("started_at"),
        "purchased",
        propensity.alias("propensity"),
    )


def forecast_volume(events: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return actual and forecast hourly event counts for ``hours`` hours from ``start``.

    The forecast is the hour-of-day median scaled by a weekday factor, both estimated from all data
    before ``start``. Medians make the baseline robust to past outages and traffic spikes.
    """
    hour = col("hour")
    counts = truncate_lineage(
        events.filter(col("received_at") < timestamp_lit(start + hours * _HOUR))
        .groupBy(
            whole_intervals_between(timestamp_lit(start), "received_at", _HOUR).alias(
                "hour"
            )
        )
        .agg(count("*").alias("actual"))
    )
    day_start = hour - pmod(hour, lit(24))
    # Zero-fill missing hours on days that had any traffic, and across the forecast horizon.
    all_hours = (
        counts.filter(hour < 0)
        .select(explode(sequence(day_start, day_start + 23)))
        .union(events.sparkSession.range(hours, numPartitions=1))
        .toDF("hour")
    )
    hour_of_day_window = Window.partitionBy(pmod(hour, lit(24)))
    weekday_window = Window.partitionBy(dayofweek(business_day("hour_start")))
    observed = when(hour < 0, col("actual"))
    ratio = try_divide(observed, col("usual"))
    # Shrink the weekday factor towards 1; one day of observations gets a weight of 0.5.
    weight = 1 - 24 / (24 + count(ratio).over(weekday_window))
    weekday_factor = 1 + weight * (
        coalesce(median(ratio).over(weekday_window), lit(1)) - 1
    )
    return (
        counts.unionByName(all_hours.withColumn("actual", lit(0)))
        .groupBy("hour")
        .agg(F.sum("actual").alias("actual"))
        .withColumn("hour_start", timestamp_lit(start) + hour * lit(_HOUR))
        .withColumn(
            "usual", coalesce(median(observed).over(hour_of_day_window), lit(0))
        )
        .withColumn("expected", col("usual") * weekday_factor)
        .filter(hour >= 0)
        .select("hour_start", "actual", "expected")
        .withColumn("shortfall", col("expected") - col("actual"))
    )


def order_cancel_risk(
    spark: SparkSession, data_dir: str, dumped_at: datetime = LAST_DUMP_AT
) -> DataFrame:
    """Predict the cancellation risk of each paid order in the dump, to discount stale revenue."""
    return predict_cancel_risk(*read_snapshot_and_changes(spark, data_dir), dumped_at)


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = PROPENSITY_CUTOFF
) -> DataFrame:
    """Predict each recent session's purchase probability from its first event."""
    return predict_purchase_propensity(
        read_table(spark, data_dir, "lake_events"), cutoff
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    hours: int = 48,
) -> DataFrame:
    """Compare hourly event counts with the forecast, so silent data loss shows as a shortfall."""
    return forecast_volume(read_table(spark, data_dir, "lake_events"), start, hours)
