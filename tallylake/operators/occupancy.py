"""Count concurrent time spans per minute with a sweep line instead of a self-join.

Start and end events form one timeline with a running count of open spans. The intervals between
consecutive events do not overlap, so splitting them at minute boundaries adds one row per minute,
regardless of how many spans cover it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tallylake.functions.clock import from_epoch_micros, to_micros, minute_start
from tallylake.functions.columns import sum_where
from tallylake.operators.running import lead_value, with_window_columns, total
from tallylake.session import truncate_lineage


def occupancy_by_minute(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spans (``start``, ``end``, ``is_wasted``) by group and ``minute_start``.

    Times are epoch microseconds and ``end`` is exclusive. ``started`` counts the spans that begin
    in the minute, and ``unmeasured`` the subset with a null end, which have zero duration. ``peak``
    is the maximum concurrency, ``busy_us`` the total span time within the minute, and ``wasted_us``
    the wasted part of that time. Minutes with no starting or open spans are omitted.
    """
    endpoints = create_map(lit(1), "start", lit(-1), coalesce("end", "start"))
    is_start = col("change") == 1
    events = (
        spans.select(
            *keys, "end", "is_wasted", explode(endpoints).alias("change", "start")
        )
        .groupBy(*keys, "start")
        .agg(
            F.sum("change").alias("change"),
            sum_where(col("is_wasted"), "change").alias("wasted_change"),
            count_if(is_start).alias("started"),
            count_if(is_start & col("end").isNull()).alias("unmeasured"),
        )
    )
    window_cols = dict(
        open=total("change"), wasted=total("wasted_change"), end=lead_value("start")
    )
    intervals = (
        with_window_columns(truncate_lineage(events), keys, ["start"], **window_cols)
        .filter((col("open") > 0) | (col("started") > 0))
        .withColumn(
            "end", when(col("open") > 0, col("end")).otherwise(col("start") + 1)
        )
        .withColumn("instant", col("start"))
    )
    # Split by day first to keep the exploded arrays small, even for very long intervals.
    minute_intervals = _split_intervals(
        _split_intervals(intervals, timedelta(days=1)), timedelta(minutes=1)
    )
    is_first = col("start") == col("instant")
    duration = col("end") - col("start")
    minute = minute_start(from_epoch_micros("start")).alias("minute_start")
    return minute_intervals.groupBy(*keys, minute).agg(
        sum_where(is_first, "started").alias("started"),
        sum_where(is_first, "unmeasured").alias("unmeasured"),
        F.max("open").alias("peak"),
        F.sum(col("open") * duration).alias("busy_us"),
        F.sum(col("wasted") * duration).alias("wasted_us"),
    )


def _split_intervals(intervals: DataFrame, bucket_width: timedelta) -> DataFrame:
    start = col("start")
    end = col("end")
    step = lit(to_micros(bucket_width))
    bucket_starts = explode(sequence(start - pmod(start, step), end - 1, step))
    clipped_bounds = {
        "start": greatest(start, "mark"),
        "end": least(end, col("mark") + step),
    }
    return (
        intervals.withColumn("mark", bucket_starts)
        .withColumns(clipped_bounds)
        .drop("mark")
    )
