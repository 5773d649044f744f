"""Compute cumulative offsets and row numbers without a single-partition sort."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from tallylake.llm.corpus import IDENTITY_COLUMNS, unique_column_name
from tallylake.operators.joins import broadcast_if_small
from tallylake.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 8


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in the same group.

    Rows are ordered by a seeded hash of their identity columns. The leading hash bits split every
    group, however skewed, into evenly sized blocks that are summed independently. The offsets do
    not depend on the number of blocks. ``df`` is evaluated once and stored by ``materialise``.
    """
    prefix_bits = (
        get_shuffle_partitions(df.sparkSession) * _BLOCKS_PER_PARTITION
    ).bit_length()
    row_hash = xxhash64(lit(seed), *IDENTITY_COLUMNS)
    block = struct(*group_cols, shiftright(row_hash, 64 - prefix_bits).alias("range"))
    block_window = Window.partitionBy("block").orderBy(row_hash, *IDENTITY_COLUMNS)
    running_size = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_offsets = materialise(
        df.withColumn("block", block).withColumn("offset", running_size - col("size"))
    )

    group_window = Window.partitionBy(
        *(f"block.{name}" for name in group_cols)
    ).orderBy("block.range")
    block_starts = (
        local_offsets.groupBy("block")
        .agg(F.sum("size").alias("size"))
        .select(
            "block",
            (F.sum("size").over(group_window) - col("size")).alias("block_start"),
        )
    )
    # Broadcast only when ungrouped: a group has at most 2 ** prefix_bits blocks, but the number of
    # groups is unbounded.
    return (
        local_offsets.join(
            block_starts if group_cols else broadcast(block_starts), "block"
        )
        .withColumn("offset", col("block_start") + col("offset"))
        .drop("block", "block_start")
    )


def with_written_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with zero-based row numbers in the order the rows were written.

    Spark orders input files by size, so a sorted Parquet table is not read back sorted. If ``df``
    is not read directly from Parquet, its rows get monotonically increasing ids in their current
    order instead.
    """
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "first")
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.withColumns(
            {file_col: metadata.file_path, output_col: metadata.row_index}
        )
    except AnalysisException:
        return df.withColumn(output_col, monotonically_increasing_id())
    running_count = F.sum("count").over(Window.orderBy(length(file_col), file_col))
    file_offsets = (
        indexed.groupBy(file_col)
        .count()
        .select(file_col, (running_count - col("count")).alias(offset_col))
    )
    joined = indexed.join(broadcast_if_small(file_offsets), file_col)
    return joined.withColumn(output_col, col(offset_col) + col(output_col)).drop(
        file_col, offset_col
    )
