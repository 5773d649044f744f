"""Business-day queries and partition pruning for the event lake.

A row's partition date can differ from the business day it was received, because partitions are
assigned at write time. Reading one partition is cheap but misses rows; filtering only on the
timestamp is exact but scans every partition. Also reading the adjacent partitions and then
filtering on the timestamp is both cheap and nearly exact.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, datediff

from tallylake.defaults import BUSINESS_OFFSET_HOURS, REPORT_DAY
from tallylake.functions.clock import business_day, on_business_day
from tallylake.functions.columns import or_zero
from tallylake.lake.refine import write_partitioned_by_day
from tallylake.plans.scans import get_scan_metrics
from tallylake.session import run_concurrently, create_work_folder
from tallylake.sources.tables import literal_table, read_table

VIEW_COLUMNS = ("event_id", "name", "user_id", "amount", "received_at", "dt")


def in_nearby_partitions(days: Sequence[date], neighbours: int) -> Column:
    """Build a predicate matching partitions within ``neighbours`` days of any of ``days``."""
    offsets = range(-neighbours, neighbours + 1)
    return col("dt").isin(
        sorted({day + timedelta(days=n) for day in days for n in offsets})
    )


def read_business_day(
    events: DataFrame,
    day: date,
    columns: Sequence[str] = ("*",),
    offset_hours: float = BUSINESS_OFFSET_HOURS,
    neighbours: int = 1,
) -> DataFrame:
    """Read the rows received on ``day`` from partitions within ``neighbours`` days of it."""
    received_on_day = on_business_day("received_at", day, offset_hours)
    return events.filter(
        in_nearby_partitions([day], neighbours) & received_on_day
    ).select(*columns)


def build_day_filters(day: date) -> dict[str, Column]:
    """Return seven common filter predicates for ``day``, keyed by name."""
    partition_col = col("dt")
    received_on_day = business_day("received_at") == day
    return {
        "partition_eq": partition_col == day,
        "partition_range": (partition_col >= day)
        & (partition_col < day + timedelta(days=1)),
        "partition_wrapped": date_format(partition_col, "yyyy-MM-dd")
        == day.isoformat(),
        "timestamp_only": on_business_day("received_at", day),
        "timestamp_cast": received_on_day,
        "both_narrow": (partition_col == day) & received_on_day,
        "both_wide": in_nearby_partitions([day], 1) & received_on_day,
    }


def compare_day_filters(events: DataFrame, day: date) -> DataFrame:
    """Run each ``build_day_filters`` predicate on a day-partitioned lake; report scan metrics."""
    filters = build_day_filters(day)

    def measure_filter(name: str) -> tuple:
        count_df = events.filter(filters[name]).agg(count("*"))
        ((event_count,),) = count_df.collect()
        scans = get_scan_metrics(count_df)
        return (
            name,
            event_count,
            sum(s.folders for s in scans),
            sum(s.files for s in scans),
        )

    return literal_table(
        events.sparkSession,
        run_concurrently(events.sparkSession, measure_filter, filters),
        "form string, events bigint, folders_read bigint, files_read bigint",
    )


def count_partition_mismatches(events: DataFrame) -> DataFrame:
    """Count events per partition date and business day, where the two differ."""
    return (
        events.withColumn("business_day", business_day("received_at"))
        .filter(col("dt") != col("business_day"))
        .groupBy("dt", "business_day")
        .agg(
            datediff("business_day", "dt").alias("days_apart"),
            count("*").alias("events"),
        )
    )


def compute_coverage_by_neighbours(events: DataFrame) -> DataFrame:
    """Compute overall ``read_business_day`` coverage for each ``neighbours`` that improves it."""
    neighbours = F.abs(datediff(business_day("received_at"), "dt")).alias("neighbours")
    # These unpartitioned windows stay small: there is one row per distance in days.
    cumulative_window = Window.orderBy("neighbours")
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        events.groupBy(neighbours)
        .count()
        .select(
            "neighbours",
            (2 * col("neighbours") + 1).alias("folders_read"),
            F.sum("count").over(cumulative_window).alias("events_found"),
            or_zero(F.sum("count").over(following_window)).alias("events_missed"),
        )
    )


def compute_utc_partition_loss(events: DataFrame) -> DataFrame:
    """Compare each business day's event count when reading one UTC partition versus three."""
    day = business_day("received_at")
    days_apart = F.abs(datediff(col("received_at").cast("date"), day))
    missed = col("wide_events") - col("narrow_events")
    return (
        events.groupBy(day.alias("business_day"))
        .agg(
            count_if(days_apart == 0).alias("narrow_events"),
            count_if(days_apart <= 1).alias("wide_events"),
        )
        .withColumns({"missed": missed, "missed_share": missed / col("wide_events")})
    )


def business_day_view(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    columns: Sequence[str] = VIEW_COLUMNS,
    offset_hours: float = BUSINESS_OFFSET_HOURS,
) -> DataFrame:
    """Read one business day's events from its partition and the two adjacent partitions."""
    return read_business_day(
        read_table(spark, data_dir, "lake_events"), day, columns, offset_hours
    )


def day_filter_comparison(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare seven day filters by event count and by the partitions and files they scan."""
    events = read_table(spark, data_dir, "lake_events")
    return compare_day_filters(
        write_partitioned_by_day(events, f"{create_work_folder(spark, 'days')}/lake"),
        day,
    )


def partition_boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events whose partition date differs from the business day they were received."""
    return count_partition_mismatches(read_table(spark, data_dir, "lake_events"))


def day_read_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many adjacent partitions a business-day read must scan to cover every event."""
    return compute_coverage_by_neighbours(read_table(spark, data_dir, "lake_events"))


def utc_partition_day_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a business-day report misses by reading a single UTC date partition."""
    return compute_utc_partition_loss(read_table(spark, data_dir, "lake_events"))
