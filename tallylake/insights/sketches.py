"""Sketch-based distinct counts and heavy hitters, computed in one pass without shuffling IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallylake.functions.columns import merge_group
from tallylake.sources.tables import read_table

# A theta sketch keeps the 2**15 smallest hashes: exact up to that many IDs, ~0.6% error beyond.
DISTINCT_SKETCH_BITS = 15
TRAILING_DAYS = 7

# With 8,192 counters, the count error is at most 0.05% of the total row count.
FREQUENCY_COUNTERS = 8192
MIN_FREQUENT_SHARE = 0.01


def estimate_active_users(
    events: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Return daily event counts with estimated distinct users, sessions and rolling users."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    def merge_sketches(name: str) -> Column:
        return theta_union_agg(name, DISTINCT_SKETCH_BITS)

    same_day = col("counts_for") == col("dt")
    return (
        events.groupBy("dt", merge_group())
        .agg(
            count("*").alias("events"),
            build_sketch("user_id").alias("user_sketch"),
            build_sketch("session_id").alias("session_sketch"),
        )
        .groupBy("dt")
        .agg(
            F.sum("events").alias("events"),
            theta_sketch_estimate(merge_sketches("user_sketch")).alias("users"),
            theta_sketch_estimate(merge_sketches("session_sketch")).alias("sessions"),
            merge_sketches("user_sketch").alias("day_sketch"),
        )
        .withColumn(
            "counts_for", explode(sequence("dt", date_add("dt", trailing_days - 1)))
        )
        .groupBy("counts_for")
        .agg(
            *(
                F.max(when(same_day, col(c))).alias(c)
                for c in ("events", "users", "sessions")
            ),
            theta_sketch_estimate(merge_sketches("day_sketch")).alias(
                f"users_{trailing_days}d"
            ),
        )
        .dropna(subset="events")
        .withColumnRenamed("counts_for", "dt")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of each string column's non-null rows.

    To allow for sketch error, values down to 75% of that threshold may also be returned.
    """
    report_threshold = 0.75 * min_share
    max_values = int(1 / report_threshold) + 1
    num_counters = max(FREQUENCY_COUNTERS, 32 * max_values)
    sketch = call_function("approx_top_k_accumulate", "key_value", lit(num_counters))
    merged = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    top_k = call_function("approx_top_k_estimate", "sketch", lit(max_values))
    return (
        df.unpivot([], list(columns), "dimension", "key_value")
        .dropna()
        .groupBy("dimension", merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("total_events"))
        .groupBy("dimension")
        .agg(merged.alias("sketch"), F.sum("total_events").alias("total_events"))
        .select("dimension", inline(top_k).alias("key_value", "events"), "total_events")
        .filter(col("events") >= report_threshold * col("total_events"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily users, daily sessions and 7-day users, which additive summaries can't give."""
    return estimate_active_users(read_table(spark, data_dir, "lake_events"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users and pages that drive cost and data skew."""
    return find_frequent_values(
        read_table(spark, data_dir, "lake_events"), ["user_id", "path"]
    )
