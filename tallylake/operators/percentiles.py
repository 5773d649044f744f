"""Exact discrete percentiles, which always return an observed value.

Spark's exact ``percentile`` interpolates and holds a group's values in one task. Here a skewed group
is range-partitioned into slices by value and each slice is counted. Only the few slices containing
a requested rank have their values shuffled; the others are each reduced to a count first.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exists,
    floor,
    least,
    lit,
    when,
)

from tallylake.functions.columns import ColumnOrName, as_column, or_zero
from tallylake.operators.joins import join_on_keys
from tallylake.operators.slices import slice_skewed_groups


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Mapping[str, float],
    **additive_aggs: Column,
) -> DataFrame:
    """Return each group's non-null value count n as ``measured``, plus one column per percentile.

    Percentile p is the value at zero-based position ``floor(p / 100 * n)``, capped at the last
    position, so 100 is the maximum. All percentiles are 0 if n is 0. ``additive_aggs`` are counts
    or sums to compute in the same pass. ``rows`` is evaluated up to three times, so truncate its
    lineage first if it is expensive to compute.
    """
    sliced, max_slice_id = slice_skewed_groups(
        rows.withColumn("_value", as_column(value)), keys, ["_value"], "_slice"
    )
    histogram_value = col("_value")
    if max_slice_id:
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        skippable_slices = broadcast(
            _find_skippable_slices(sliced, keys, percentiles.values())
        )
        sliced = join_on_keys(sliced, skippable_slices, [*keys, "_slice"], "left")
        histogram_value = when(col("_passed_over").isNull(), histogram_value)
    histogram = sliced.groupBy(*keys, "_slice", histogram_value.alias("_listed")).agg(
        count("_value").alias("_count"),
        *(column.alias(name) for name, column in additive_aggs.items()),
    )

    def select_percentile(percent: float) -> Column:
        return or_zero(F.min(when(col("_up_to") > _position(percent), col("_listed"))))

    return (
        _add_cumulative_counts(histogram, keys, ["_slice", "_listed"])
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            or_zero(F.sum("_count")).alias("measured"),
            *(
                select_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )


def _find_skippable_slices(
    sliced: DataFrame, keys: Sequence[str], percentiles: Iterable[float]
) -> DataFrame:
    counts = (
        sliced.dropna(subset="_slice")
        .groupBy(*keys, "_slice")
        .agg(count("_value").alias("_count"))
    )
    first_rank = col("_up_to") - col("_count")
    last_rank = col("_up_to") - 1
    has_target_rank = exists(
        array(*map(_position, percentiles)),
        lambda rank: rank.between(first_rank, last_rank),
    )
    return (
        _add_cumulative_counts(counts, keys, ["_slice"])
        .filter(~has_target_rank)
        .select(*keys, "_slice", lit(True).alias("_passed_over"))
    )


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return counts.withColumns(
        {
            "_up_to": F.sum("_count").over(running_window),
            "_n": F.sum("_count").over(group_window),
        }
    )


def _position(percent: float) -> Column:
    return least(floor(lit(percent / 100) * col("_n")), col("_n") - 1)
