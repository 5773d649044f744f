"""Select the first, last or top N rows per key, with a map-side reduction before the shuffle.

When selecting a single row, the remaining columns break ties, so task retries are deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallylake.functions.columns import ColumnOrName


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), plus any per-key ``aggregates``."""
    return _select_row_per_key(rows, keys, order_by, F.min, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any per-key ``aggregates``."""
    return _select_row_per_key(rows, keys, order_by, F.max, aggregates)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle as long as ``limit`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    tie_break_cols = (name for name in rows.columns if name not in (*keys, *order_by))
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *tie_break_cols)).alias("_row"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    columns = (
        name if name in keys else col("_row")[name].alias(name) for name in rows.columns
    )
    return aggregated.select(*columns, *aggregates)
