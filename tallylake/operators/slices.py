"""Range partitioning of skewed groups into ordered slices of roughly equal size.

Salting cannot distribute a group whose rows must be processed in order. Splitting on the sort key
can: slices run in separate tasks, and only a summary passes from one to the next. Split points are
sampled from the rows, so dense and sparse ranges produce similarly sized slices. Sampling affects
only which task processes a row, never the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.columns import with_pushdown_barrier
from tallylake.plans.scans import estimate_size_in_bytes
from tallylake.session import get_shuffle_partitions

ROWS_PER_SLICE_CONF = "spark.tallylake.rowsPerSlice"

# Caps the size of the split point broadcast. Past this limit slices grow; no rows are dropped.
MAX_SPLIT_POINTS = 100_000

# Oversample: splitting at every sampled row would make some slices ten times as large as others.
_SAMPLES_PER_SPLIT_POINT = 10

# Per-task memory budget for a slice, and the assumed row size.
_TASK_BYTES = 128_000_000
_BYTES_PER_ROW = 64


class SliceResult(NamedTuple):
    rows: DataFrame
    last_slice: int


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target slice size in rows.

    The default scales with the cluster to keep the sample small, up to the task memory budget.
    """
    default = min(
        max(100_000, 500 * get_shuffle_partitions(spark)), _TASK_BYTES // _BYTES_PER_ROW
    )
    return int(spark.conf.get(ROWS_PER_SLICE_CONF, str(default)))


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_col: str
) -> SliceResult:
    """Add ``slice_col``, a zero-based slice number that is non-decreasing along ``order_by``.

    It is null for groups that fit in one task, and ``last_slice`` is 0 if all groups do. Rows with
    the same keys and sort values share a slice and count as one, so aggregate them before shuffling
    by slice. Runs one sampling job unless the whole input fits in a slice, as most batches do.
    """
    unsliced = SliceResult(df.withColumn(slice_col, lit(None).cast("int")), 0)
    if (
        estimate_size_in_bytes(df)
        <= get_rows_per_slice(df.sparkSession) * _BYTES_PER_ROW
    ):
        return unsliced
    split_points = _sample_split_points(df, keys, order_by)
    collected_splits = split_points.toArrow()
    if not collected_splits.num_rows:
        return unsliced

    last_slice = pc.max(pc.list_value_length(collected_splits["_cuts"])).as_py()
    broadcast_splits = broadcast(
        df.sparkSession.createDataFrame(collected_splits, split_points.schema)
    )
    search_df = (
        df.withColumn("_group", with_pushdown_barrier(_group_hash(keys)))
        .join(broadcast_splits, "_group", "left")
        .withColumn("_position", struct(*order_by))
        .withColumn("_passed", when(col("_cuts").isNotNull(), 0))
    )
    # Binary search for the number of split points at or before the row, one projection per step.
    slice_index = col("_passed")
    for bit in reversed(range(last_slice.bit_length())):
        candidate = slice_index + (1 << bit)
        at_or_after_split = get("_cuts", candidate - 1) <= col("_position")
        search_df = search_df.withColumn(
            "_passed", when(at_or_after_split, candidate).otherwise(slice_index)
        )
    return SliceResult(
        search_df.select(
            *df.columns, with_pushdown_barrier(slice_index).alias(slice_col)
        ),
        last_slice,
    )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: the groups just share split points."""
    return xxhash64(*keys) if keys else lit(0)


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the sorted split points for each ``_group`` that has at least two."""
    sample_hash = xxhash64(*keys, *order_by)
    sample_interval = max(
        1, get_rows_per_slice(df.sparkSession) // _SAMPLES_PER_SPLIT_POINT
    )
    sorted_samples = sort_array(collect_list("position"))
    split_points = F.filter(
        sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_SPLIT_POINT == 0
    )
    return (
        df.filter(pmod(sample_hash, lit(sample_interval)) == 0)
        .select(sample_hash, _group_hash(keys), struct(*order_by))
        .toDF("draw", "_group", "position")
        .distinct()
        .orderBy("draw")
        .limit(MAX_SPLIT_POINTS * _SAMPLES_PER_SPLIT_POINT)
        .groupBy("_group")
        .agg(split_points.alias("_cuts"))
        .filter(size("_cuts") > 1)
    )
