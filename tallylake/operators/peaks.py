"""Find the sliding window with the most arrivals.

Arrivals are counted per microsecond and partitioned into time buckets, which bounds the rows per
task regardless of traffic. Each bucket overlaps the next by one window width.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    lit,
    max_by,
    pmod,
    when,
)

from tallylake.functions.clock import epoch_micros, from_epoch_micros, to_micros
from tallylake.functions.columns import or_zero

_WINDOWS_PER_BUCKET = 20


def sliding_peak(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    """Return each group's ``arrivals``, ``peak`` count in any ``width`` window, and ``peak_start``.

    Windows are start-inclusive and end-exclusive. On a tie, the earliest window is reported.
    """
    windows = _assign_time_buckets(df, keys, time_col, width).withColumn(
        "_fill", _fill(keys, width)
    )
    return _select_peak_window(windows.filter("_is_own"), keys)


def sliding_peak_with_total(
    df: DataFrame, key: str, time_col: str, width: timedelta
) -> DataFrame:
    """Compute ``sliding_peak`` per ``key``, plus an overall ``is_total`` row from the same shuffle."""
    windows = (
        _assign_time_buckets(df, [key], time_col, width)
        .repartition("_stretch")
        .withColumns({"_of_key": _fill([key], width), "_of_all": _fill([], width)})
        .filter("_is_own")
    )
    window_counts = create_map(lit(False), "_of_key", lit(True), "_of_all")
    default_total_row = df.sparkSession.sql("SELECT true AS is_total")
    windows_with_total = (
        windows.select(
            key, "_instant", "_count", explode(window_counts).alias("is_total", "_fill")
        )
        .withColumn(key, when(~col("is_total"), col(key)))
        .unionByName(default_total_row, allowMissingColumns=True)
    )
    return _select_peak_window(windows_with_total, ["is_total", key])


def _assign_time_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    bucket_micros = to_micros(width) * _WINDOWS_PER_BUCKET
    offset = pmod("_instant", lit(bucket_micros))
    bucket = col("_instant") - offset
    target_buckets = when(
        offset < to_micros(width), array(bucket, bucket - bucket_micros)
    ).otherwise(array(bucket))
    return (
        df.groupBy(*keys, epoch_micros(time_col).alias("_instant"))
        .agg(count("*").alias("_count"))
        .withColumn("_stretch", explode(target_buckets))
        .withColumn("_is_own", col("_stretch") == bucket)
    )


def _fill(keys: Sequence[str], width: timedelta) -> Column:
    """Count the arrivals in the window that starts at the current row.

    Uses a difference of running sums, because Spark recomputes a sliding frame for every row.
    """
    window_spec = Window.partitionBy("_stretch", *keys).orderBy("_instant")
    count_before_end, count_before_start = (
        F.sum("_count").over(
            window_spec.rangeBetween(Window.unboundedPreceding, offset - 1)
        )
        for offset in (to_micros(width), 0)
    )
    return count_before_end - or_zero(count_before_start)


def _select_peak_window(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Window counts have low cardinality, so grouping by them first avoids sorting all windows.
    return (
        windows.groupBy(*keys, "_fill")
        .agg(F.sum("_count").alias("_count"), F.min("_instant").alias("_instant"))
        .groupBy(*keys)
        .agg(
            or_zero(F.sum("_count")).alias("arrivals"),
            or_zero(F.max("_fill")).alias("peak"),
            from_epoch_micros(max_by("_instant", "_fill")).alias("peak_start"),
        )
    )
