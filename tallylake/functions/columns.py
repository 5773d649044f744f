"""General helpers for building columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode_outer,
    lit,
    spark_partition_id,
    when,
)

type ColumnOrName = Column | str

_MERGE_GROUPS = 256


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap ``col`` so that downstream filters reference its result instead of re-evaluating it.

    Predicate pushdown inlines a column's expression into every pushed filter, which is wasteful
    for expensive expressions such as JSON parsing. A generator blocks the pushdown.
    """
    return explode_outer(array(col))


def merge_group() -> Column:
    """Return a salt key for merging per-task sketches in a two-stage aggregation.

    Without it, a single task would receive a hot key's sketch from every scan task.
    """
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def or_zero(col: ColumnOrName) -> Column:
    return coalesce(col, lit(0))


def or_false(col: ColumnOrName) -> Column:
    return coalesce(col, lit(False))


def sum_where(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over the rows that match ``condition``, returning 0 if none do."""
    return or_zero(F.sum(when(condition, as_column(col))))


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values in ``col`` with null."""
    return when(F.abs(col) < float("inf"), as_column(col))


def int_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact 64-bit integer arithmetic, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))
