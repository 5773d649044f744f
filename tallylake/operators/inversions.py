"""Count inversions (row pairs where the earlier row has the greater value) without a self-join."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, explode, lit, shiftright

from tallylake.functions.columns import or_zero, sum_where
from tallylake.operators.slices import slice_skewed_groups
from tallylake.session import get_shuffle_partitions


def count_inversions(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Count each group's ``rows`` and the ``inversions`` of ``value_col`` in ``position_col`` order.

    Neither column may be null. A skewed group is range-partitioned twice: into runs by position and
    into bands by value. A pair is then within one run, across runs within one band, or across both,
    and the three cases are counted separately. No task holds more than one run or band in memory.
    """
    with_runs, max_run_id = slice_skewed_groups(
        df.select(*keys, position_col, value_col), keys, [position_col], "_run"
    )
    by_run = with_runs.repartition(*keys, "_run")
    counts = _count_within_partitions(by_run, keys, "_run", [position_col, value_col])
    if not max_run_id:
        return counts
    with_bands, _ = slice_skewed_groups(
        with_runs, keys, [value_col, position_col], "_band"
    )
    skewed_rows = with_bands.filter(col("_run").isNotNull())
    # Set the partition count, or Spark would coalesce these narrow rows into a few slow tasks.
    by_band = skewed_rows.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_band"
    )
    # Sorting a band by run and then by value leaves only the inversions across runs.
    band_counts = _count_within_partitions(
        by_band, keys, "_band", ["_run", value_col]
    ).drop("rows")
    for partial_counts in (
        band_counts,
        _count_across_runs_and_bands(skewed_rows, keys, max_run_id),
    ):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    return counts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("inversions").alias("inversions")
    )


def _count_within_partitions(
    df: DataFrame, keys: Sequence[str], slice_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Count inversions of the last ``order_by`` column for each group and ``slice_col`` value.

    ``df`` must be partitioned so that no slice spans multiple partitions.
    """
    group_cols = [*keys, slice_col]
    value_col = order_by[-1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_groups(batches, group_cols):
            inversions = count_inversions_per_list(
                pa.ListArray.from_arrays(offsets, batch[value_col])
            )
            group_keys = batch.select(keys).take(offsets[:-1])
            row_counts = group_keys.append_column("rows", pa.array(np.diff(offsets)))
            yield row_counts.append_column("inversions", inversions)

    schema = f"{df.select(*keys).schema.toDDL()}, rows bigint, inversions bigint"
    sorted_df = df.sortWithinPartitions(*group_cols, *order_by)
    return sorted_df.select(*group_cols, value_col).mapInArrow(count_partition, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group is split, yielding each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        previous_row = pending[-1][-1:] if pending else batch[:1]
        starts = _find_group_boundaries(
            pa.concat_batches([previous_row, batch]).select(group_cols)
        )
        if len(starts):
            offsets = np.r_[0, starts + sum(map(len, pending))]
            yield pa.concat_batches([*pending, batch[: starts[-1]]]), offsets
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending), np.array([0, sum(map(len, pending))])


def _find_group_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the indices of rows that differ from the next row, using null-safe comparison."""
    differs = np.zeros(len(batch) - 1, bool)
    for column in batch.columns:
        values, next_values = column[:-1], column[1:]
        null_mismatch = pc.xor(values.is_null(), next_values.is_null())
        differs |= np.asarray(
            pc.coalesce(pc.not_equal(values, next_values), null_mismatch)
        )
    return np.flatnonzero(differs)


def _count_across_runs_and_bands(
    df: DataFrame, keys: Sequence[str], max_run_id: int
) -> DataFrame:
    """Count pairs where one row has an earlier run and a higher band, from (run, band) row counts.

    Two distinct run ids have exactly one highest differing bit. For each bit, runs that share the
    higher bits split into an earlier and a later half, which one window over the bands compares.
    """
    run_bits = call_function("shiftright", "_run", "_bit")
    is_later = run_bits % 2 == 1
    higher_bands_window = (
        Window.partitionBy(*keys, "_bit", "_above")
        .orderBy(desc("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pair_count = col("_later") * or_zero(F.sum("_earlier").over(higher_bands_window))
    return (
        df.groupBy(*keys, "_run", "_band")
        .count()
        .withColumn("_bit", explode(lit(list(range(max_run_id.bit_length())))))
        .groupBy(*keys, "_bit", shiftright(run_bits, 1).alias("_above"), "_band")
        .agg(
            sum_where(~is_later, "count").alias("_earlier"),
            sum_where(is_later, "count").alias("_later"),
        )
        .select(*keys, pair_count.alias("inversions"))
    )


def count_inversions_per_list(lists: pa.Array) -> pa.Array:
    """Count inversions in each list with a vectorised merge sort. Lists must be non-empty.

    Each position an element moves left during a merge corresponds to one inversion.
    """
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    ranks = np.unique(
        lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )[1]
    index = np.arange(len(ranks))
    index_in_list = index - np.repeat(starts, lengths)
    inversions = np.zeros(len(ranks), np.int64)
    for level in range(int(lengths.max(initial=1) - 1).bit_length()):
        block_start = index - index_in_list % (2 << level)
        merge_order = np.argsort(block_start * len(ranks) + ranks, kind="stable")
        inversions += np.maximum(merge_order - index, 0)
        ranks = ranks[merge_order]
    return pa.array(np.add.reduceat(inversions, starts), pa.int64())
