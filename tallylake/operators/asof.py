"""As-of join: match each row to the nearest row in time with the same join key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tallylake.functions.clock import epoch_micros, to_micros
from tallylake.operators.running import latest, with_window_columns


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    forward: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``match`` to ``left``: the nearest ``right`` row as a struct, or null if there is none.

    The match is at most ``tolerance`` before the left row, or after it if ``forward``; both bounds
    are inclusive. Ties are resolved by the greatest ``tie_break``. Null keys and timestamps never
    match. Both sides are unioned into one timeline per key, which avoids a pairwise join.
    """
    direction = -1 if forward else 1
    tie_break_cols = {f"_tie_{name}": col(name) for name in tie_break}
    right_events = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        (epoch_micros(right_time) * direction).alias("_time"),
        lit(False).alias("_asks"),
        *(column.alias(name) for name, column in tie_break_cols.items()),
        struct(*right.columns).alias("_right"),
    )
    left_events = left.select(
        *keys,
        (epoch_micros(left_time) * direction).alias("_time"),
        lit(True).alias("_asks"),
        # Salt the sort key so that rows with the same timestamp can be split across slices.
        xxhash64(*left.columns).alias("_spread"),
        struct(*left.columns).alias("_left"),
    )
    timeline = right_events.unionByName(left_events, allowMissingColumns=True)
    with_nearest = with_window_columns(
        timeline,
        keys,
        ["_time", "_asks", *tie_break_cols, "_spread"],
        _nearest=latest("_right"),
    )
    gap_micros = col("_time") - epoch_micros(col("_nearest")[right_time]) * direction
    match = when(gap_micros <= to_micros(tolerance), col("_nearest"))
    return with_nearest.filter("_asks").select("_left.*", match.alias("match"))
