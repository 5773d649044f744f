"""User activity profiles and data quality metrics for event arrival."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    row_number,
)

from tallylake.functions.clock import business_day, to_micros, micros_between
from tallylake.operators.picks import first_per_key
from tallylake.sources.tables import read_table

TOP_USERS = 50
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)
VERY_LATE_THRESHOLD = timedelta(hours=24)


def build_user_profiles(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        count("*").alias("events"),
        F.sum("amount").alias("amount"),
        count_distinct("session_id").alias("sessions"),
        avg("duration_ms").alias("dwell"),
    )


def top_by_amount(profiles: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` profiles by amount. Limiting before ranking avoids a full sort."""
    sort_keys = [desc_nulls_last("amount"), asc_nulls_last("user_id")]
    rank = row_number().over(Window.orderBy(sort_keys))
    return profiles.orderBy(sort_keys).limit(limit).select(rank.alias("place"), "*")


def compute_arrival_quality(events: DataFrame) -> DataFrame:
    """Count distinct events and duplicates per business day and device.

    Events are also bucketed by the delay of their first arrival.
    """
    arrivals = events.select("event_id", "device", "occurred_at", "received_at")
    delay = micros_between("occurred_at", "received_at")
    tolerance = to_micros(CLOCK_SKEW_TOLERANCE)
    very_late = to_micros(VERY_LATE_THRESHOLD)
    delay_buckets = {
        "on_time": delay.between(-tolerance, tolerance),
        "late": (delay > tolerance) & (delay <= very_late),
        "very_late": delay > very_late,
        "ahead": delay < -tolerance,
        "no_clock": delay.isNull(),
    }
    return (
        first_per_key(arrivals, ["event_id"], ["received_at"], repeats=count("*") - 1)
        .groupBy(business_day("received_at").alias("business_day"), "device")
        .agg(
            count("*").alias("events"),
            F.sum("repeats").alias("repeats"),
            *(
                count_if(condition).alias(bucket)
                for bucket, condition in delay_buckets.items()
            ),
        )
    )


def top_user_profiles(
    spark: SparkSession, data_dir: str, limit: int = TOP_USERS
) -> DataFrame:
    """Profile all users across the lake and return those with the highest total amount."""
    return top_by_amount(
        build_user_profiles(read_table(spark, data_dir, "lake_events")), limit
    )


def event_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events, late arrivals, and skewed or missing event timestamps."""
    return compute_arrival_quality(read_table(spark, data_dir, "lake_events"))
