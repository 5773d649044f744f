"""Skew-tolerant join of per-group aggregates back to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.operators.joins import join_on_keys


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys`` so that Spark's skew join optimisation can apply.

    Spark splits a skewed join only if both sides come directly from a shuffle. With plain equality
    the aggregate would keep its partitioning and send a hot key to one task, as a window does.
    Null-safe equality uses different shuffle keys, which forces the aggregate to be reshuffled.
    """
    return join_on_keys(df, aggregate_df, keys, how)
