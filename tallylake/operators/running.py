"""Skew-resistant ordered window functions that spread large groups across tasks.

    with_window_columns(payments, ["benefit_id"], ["paid_at", "payment_id"], spent=total("discount"))

returns the same rows as the equivalent built-in window function. Skewed groups are split into
slices. The window is evaluated per slice, then combined with the other slices' contributions from
a summary table with one row per slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.operators.joins import join_on_keys
from tallylake.operators.slices import slice_skewed_groups


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into four steps so it can be evaluated over slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the running sum, including the current row."""
    return _make_cumulative_function(
        F.sum, value, lambda local, carry: coalesce(local + carry, local, carry)
    )


def least(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the running minimum, including the current row."""
    return _make_cumulative_function(F.min, value, F.least)


def running_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the running maximum, including the current row."""
    return _make_cumulative_function(F.max, value, greatest)


def latest(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        lambda window: last(value, ignorenulls=True).over(_up_to(window, 0)),
        lambda sort_key: max_by(value, when(as_column(value).isNotNull(), sort_key)),
        lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _up_to(summary_window, -1)
        ),
        coalesce,
    )


def lag_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the previous row's value. Nullable values must be wrapped in a struct."""
    return _make_offset_function(lag, max_by, value)


def lead_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the next row's value. Nullable values must be wrapped in a struct."""
    return _make_offset_function(lead, min_by, value)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: SlicedWindowFunction
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys``, with ``order_by`` ascending, nulls first."""
    sliced, last_slice = slice_skewed_groups(rows, keys, order_by, "_slice")
    if not last_slice:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: func.within_slice(window) for name, func in columns.items()}
        )

    slice_keys = [*keys, "_slice"]
    summaries = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(slice_keys)
        .agg(
            *(
                func.slice_summary(struct(*order_by)).alias(name)
                for name, func in columns.items()
            )
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_values = summaries.select(
        *slice_keys,
        struct(
            *(
                func.across_slices(col(name), summary_window).alias(name)
                for name, func in columns.items()
            )
        ).alias("_carried"),
    )
    window = Window.partitionBy(slice_keys).orderBy(*order_by)
    partial_results = sliced.withColumns(
        {name: func.within_slice(window) for name, func in columns.items()}
    )
    # Safe to broadcast: one row per slice, and the number of split points is capped.
    joined = join_on_keys(partial_results, broadcast(carry_values), slice_keys, "left")
    return joined.withColumns(
        {
            name: func.combine(col(name), col("_carried")[name])
            for name, func in columns.items()
        }
    ).drop("_slice", "_carried")


def _up_to(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _make_cumulative_function(
    aggregate: Callable, value: ColumnOrName, combine: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda window: aggregate(value).over(_up_to(window, 0)),
        lambda _: aggregate(value),
        lambda summary, summary_window: aggregate(summary).over(
            _up_to(summary_window, -1)
        ),
        combine,
    )


def _make_offset_function(
    offset_func: Callable, boundary_agg: Callable, value: ColumnOrName
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda window: offset_func(value).over(window),
        lambda sort_key: boundary_agg(value, sort_key),
        lambda summary, summary_window: offset_func(summary).over(summary_window),
        coalesce,
    )
