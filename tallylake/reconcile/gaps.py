"""Reconcile the analytics tool against the lake. Lost events go undetected until the two are compared."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    when,
)

from tallylake.defaults import FUNNEL_STEPS
from tallylake.functions.clock import business_day, minute_start, on_business_day
from tallylake.functions.columns import first_matching_condition, or_false, or_zero
from tallylake.lake.days import in_nearby_partitions
from tallylake.operators.running import latest, lag_value, with_window_columns
from tallylake.reconcile.routing import filter_funnel_events
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table

# Daily, weekly and monthly.
CHECK_INTERVALS_DAYS = (1, 7, 30)


def reconcile_counts(
    lake_df: DataFrame,
    tool_df: DataFrame,
    day: date | None = None,
    funnel: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Compare lake and tool counts per business day and funnel event, for one ``day`` or all days.

    ``day_missing`` sums only shortfalls, so a surplus for one event name cannot mask a loss for another.
    """
    if day is not None:
        lake_df = lake_df.filter(on_business_day("received_at", day))
        tool_df = tool_df.filter(col("event_day") == day)

    def count_events(events: DataFrame, day_col: Column, alias: str) -> DataFrame:
        grouped = filter_funnel_events(events, funnel).groupBy(
            day_col.alias("business_day"), "name"
        )
        return grouped.agg(count("*").alias(alias))

    day_missing = F.sum(greatest("missing", lit(0))).over(
        Window.partitionBy("business_day")
    )
    return (
        count_events(lake_df, business_day("received_at"), "in_lake")
        .join(
            count_events(tool_df, col("event_day"), "in_tool"),
            ["business_day", "name"],
            "left",
        )
        .withColumn("in_tool", or_zero("in_tool"))
        .withColumn("missing", col("in_lake") - col("in_tool"))
        .withColumn("day_missing", day_missing)
    )


def match_ids(
    lake_df: DataFrame, tool_df: DataFrame, funnel: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return one row per event ID in either source, with its row count and earliest time or day in each."""
    sent_df = filter_funnel_events(lake_df, funnel).select("event_id", "received_at")
    return (
        sent_df.unionByName(
            tool_df.select("event_id", "event_day"), allowMissingColumns=True
        )
        .groupBy("event_id")
        .agg(
            count("received_at").alias("lake_rows"),
            count("event_day").alias("tool_rows"),
            F.min("received_at").alias("received_at"),
            F.min("event_day").alias("tool_day"),
        )
    )


def classify_mismatches(matched_df: DataFrame) -> DataFrame:
    """Return the IDs from ``match_ids`` that are missing, tool-only, duplicated or dated differently."""
    lake_day = business_day("received_at")
    issue = first_matching_condition(
        {
            "missing_in_tool": col("tool_rows") == 0,
            "tool_only": col("lake_rows") == 0,
            "repeated_in_tool": col("tool_rows") > 1,
            "other_day": lake_day != col("tool_day"),
        }
    )
    return matched_df.select(
        "event_id",
        issue.alias("issue"),
        "lake_rows",
        "tool_rows",
        lake_day.alias("lake_day"),
        "tool_day",
    ).dropna(subset="issue")


def find_outages(matched_df: DataFrame) -> DataFrame:
    """Return sent and lost counts per minute, with the start of each outage (a run of 100% loss)."""
    per_minute_df = truncate_lineage(
        _count_losses_by(matched_df, minute_start("received_at").alias("minute_start"))
    )
    is_outage = col("lost") == col("sent")
    flagged_df = with_window_columns(
        per_minute_df, [], ["minute_start"], dark_before=lag_value(is_outage)
    )
    outage_start = when(is_outage & ~or_false("dark_before"), col("minute_start"))
    return with_window_columns(
        flagged_df, [], ["minute_start"], last_start=latest(outage_start)
    ).select(
        *per_minute_df.columns, when(is_outage, col("last_start")).alias("outage_start")
    )


def detection_delay(day_index: Column, interval_days: Column) -> Column:
    """Return the number of days from the zero-based ``day_index`` to the next check after it."""
    return interval_days - pmod(day_index, interval_days)


def compute_loss_detection_delays(
    matched_df: DataFrame, intervals: Sequence[int] = CHECK_INTERVALS_DAYS
) -> DataFrame:
    """Compute the detection date for each day with lost events, under each check interval."""
    per_day_df = _count_losses_by(
        matched_df, business_day("received_at").alias("business_day")
    )
    first_day = F.min("business_day").over(Window.partitionBy("every_days"))
    delay = detection_delay(datediff("business_day", first_day), col("every_days"))
    return (
        per_day_df.select(
            "business_day", explode(lit(list(intervals))).alias("every_days"), "lost"
        )
        .withColumn("delay_days", delay)
        .filter(col("lost") > 0)
        .withColumn("detected_on", date_add("business_day", "delay_days"))
        .withColumn("exposure", col("lost") * col("delay_days"))
    )


def daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    funnel: Sequence[str] = FUNNEL_STEPS,
    neighbours: int | None = None,
) -> DataFrame:
    """Compare lake and tool counts per day and funnel event, with the lake as the source of truth.

    Filtering by ``day`` scans every partition. Set ``neighbours`` to prune partitions only if no row
    is stored more than that many days from its own day. ``day_read_coverage`` reports this bound.
    """
    lake_df, tool_df = _read_lake_and_tool_events(spark, data_dir)
    if day and neighbours is not None:
        lake_df = lake_df.filter(in_nearby_partitions([day], neighbours))
    return reconcile_counts(lake_df, tool_df, day, funnel)


def reconcile_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events causing count mismatches: missing, tool-only, duplicated or dated differently."""
    return classify_mismatches(match_ids(*_read_lake_and_tool_events(spark, data_dir)))


def tool_loss_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tool outages from per-minute counts of undelivered funnel events."""
    return find_outages(match_ids(*_read_lake_and_tool_events(spark, data_dir)))


def reconcile_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each day's loss goes undetected with daily, weekly or monthly reconciliation."""
    return compute_loss_detection_delays(
        match_ids(*_read_lake_and_tool_events(spark, data_dir))
    )


def _count_losses_by(matched_df: DataFrame, period: Column) -> DataFrame:
    return (
        matched_df.filter(col("lake_rows") > 0)
        .groupBy(period)
        .agg(count("*").alias("sent"), count_if(col("tool_rows") == 0).alias("lost"))
    )


def _read_lake_and_tool_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lake_events"), read_table(
        spark, data_dir, "tool_events"
    )
