"""Split an ordered series into batches by size or age, whichever limit is reached first.

Each batch boundary depends on the previous one, which would normally force a single task. Instead,
each row independently computes where a batch starting at that row would end, and the actual batches
are the chain of these links from the first row. A link spans at most ``max_size`` rows, so the chain
enters a block within its first ``max_size`` rows. Each block computes the exit for every possible
entry row. These entry-to-exit links form a much shorter chain, which is resolved recursively.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when

from tallylake.functions.clock import epoch_micros, to_micros
from tallylake.functions.columns import int_div
from tallylake.operators.running import with_window_columns, total
from tallylake.operators.slices import get_rows_per_slice
from tallylake.session import truncate_lineage

_MIN_REDUCTION_FACTOR = 4


def assign_batches(
    df: DataFrame,
    time_col: str,
    tie_break: Sequence[str],
    size_col: str,
    max_size: int,
    max_age: timedelta,
) -> DataFrame:
    """Add a ``batch`` id that is shared by all rows of a batch and increases with time.

    A batch ends with the row that brings its total ``size_col`` to ``max_size``, or before the
    first row that arrives ``max_age`` or more after its start. Every size must be at least 1, and
    ``time_col`` and ``tie_break`` must together uniquely identify a row.
    """
    numbered = with_window_columns(
        df, [], [time_col, *tie_break], _rows=total(lit(1)), _filled=total(size_col)
    ).select(
        *df.columns,
        (col("_rows") - 1).alias("_row"),
        (col("_filled") - col(size_col)).alias("_before"),
        epoch_micros(time_col).alias("_time"),
    )
    reduction_factor = max(
        _MIN_REDUCTION_FACTOR, get_rows_per_slice(df.sparkSession) // max_size
    )
    rows_per_block = reduction_factor * max_size
    links = _link_to_next_batch_start(
        numbered, rows_per_block, max_size, to_micros(max_age)
    )
    chain = _mark_chain(links, df.count(), rows_per_block, max_size, reduction_factor)
    return chain.select(*df.columns, col("_next").alias("batch"))


def _link_to_next_batch_start(
    df: DataFrame, rows_per_block: int, max_size: int, max_age_micros: int
) -> DataFrame:
    block_id = int_div("_row", rows_per_block)
    overlaps_previous = (col("_row") % rows_per_block < max_size) & (block_id > 0)
    target_blocks = when(overlaps_previous, array(block_id, block_id - 1)).otherwise(
        array(block_id)
    )
    window = Window.partitionBy("_block")
    start = Window.unboundedPreceding
    last_by_size = F.max("_row").over(
        window.orderBy("_before").rangeBetween(start, max_size - 1)
    )
    last_by_age = F.max("_row").over(
        window.orderBy("_time").rangeBetween(start, max_age_micros - 1)
    )
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumn("_next", least(last_by_size, last_by_age) + 1)
        .filter(col("_block") == block_id)
        .drop("_block", "_before", "_time")
    )


def _mark_chain(
    links: DataFrame,
    row_count: int,
    rows_per_block: int,
    max_link_span: int,
    reduction_factor: int,
) -> DataFrame:
    """Flag rows reachable from row 0 as ``_on_chain``, and set each ``_next`` to the next such row."""
    block_id = int_div("_row", rows_per_block).alias("_block")
    if row_count <= rows_per_block:
        entry_rows = links.sparkSession.range(1, numPartitions=1).toDF("_row")
    else:
        links = truncate_lineage(links)
        exit_links = (
            links.select("_row", "_next")
            .groupBy(block_id)
            .applyInArrow(
                lambda block: _find_block_exits(block).slice(0, max_link_span),
                "_row bigint, _next bigint",
            )
        )
        chain = _mark_chain(
            exit_links,
            row_count,
            rows_per_block * reduction_factor,
            max_link_span,
            reduction_factor,
        )
        entry_rows = chain.filter("_on_chain").select("_row")
    schema = links.withColumn("_on_chain", lit(None).cast("boolean")).schema
    return (
        links.groupBy(block_id)
        .cogroup(entry_rows.groupBy(block_id))
        .applyInArrow(_mark_chain_in_block, schema)
    )


def _find_block_exits(block: pa.Table) -> pa.Table:
    """Use pointer jumping to find each row's first reachable row past the block, in row order."""
    block = block.sort_by("_row")
    row_ids = block["_row"].to_numpy()
    next_ids = block["_next"].to_numpy()
    last_in_block = np.where(
        next_ids > row_ids[-1],
        np.arange(len(row_ids)),
        np.searchsorted(row_ids, next_ids),
    )
    for _ in range(len(row_ids).bit_length()):
        last_in_block = last_in_block[last_in_block]
    return pa.table({"_row": row_ids, "_next": next_ids[last_in_block]})


def _mark_chain_in_block(block: pa.Table, entry: pa.Table) -> pa.Table:
    block = block.sort_by("_row")
    row_ids = block["_row"].to_numpy()
    next_ids = block["_next"].to_numpy()
    block_end = row_ids.max(initial=-1) + 1
    # Only the last block can have no entry row, when all its rows belong to the previous batch.
    chain_ids = entry["_row"].to_pylist() or [block_end]
    while chain_ids[-1] < block_end:
        chain_ids.append(next_ids[np.searchsorted(row_ids, chain_ids[-1])])
    next_on_chain = np.array(chain_ids, np.int64)[
        np.searchsorted(chain_ids, row_ids, side="right")
    ]
    block = block.set_column(
        block.schema.get_field_index("_next"), "_next", pa.array(next_on_chain)
    )
    return block.append_column("_on_chain", pa.array(np.isin(row_ids, chain_ids)))
