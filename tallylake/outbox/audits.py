"""Audits that check that every committed outbox event is delivered on time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallylake.defaults import NOW
from tallylake.functions.clock import (
    business_day,
    micros_between,
    timestamp_lit,
    whole_intervals_between,
    in_time_range,
)
from tallylake.functions.columns import first_matching_condition, or_zero
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.orders.versions import union_versions, read_snapshot_and_changes
from tallylake.outbox.progress import ENQUEUED, is_delivery
from tallylake.outbox.upkeep import STALE_AFTER, is_stale
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table

OUTBOX_RETENTION_START = NOW - timedelta(days=5)


def summarize_backlog(
    outbox: DataFrame, now: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return total, overdue and last-day event counts and the maximum age per type and status."""
    is_stuck = (col("status") == ENQUEUED) & (
        col("updated_at") < timestamp_lit(now - stale_after)
    )
    oldest_age = whole_intervals_between(
        F.min("created_at"), timestamp_lit(now), timedelta(seconds=1)
    )
    return outbox.groupBy("event_type", "status").agg(
        count("*").alias("events"),
        count_if(is_stale(now, stale_after) | is_stuck).alias("overdue"),
        count_if(in_time_range("updated_at", now - timedelta(days=1), now)).alias(
            "entered_last_day"
        ),
        oldest_age.alias("oldest_age_s"),
    )


def audit_deliveries(outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Count and classify deliveries per outbox id, including ids missing from the outbox."""
    delivery_stats = (
        delivery_log.filter(is_delivery())
        .groupBy("outbox_id")
        .agg(
            count_distinct("record_seq").alias("deliveries"),
            F.min("logged_at").alias("first_delivered_at"),
        )
    )
    delivery_count = or_zero("deliveries")
    verdict = first_matching_condition(
        {
            "phantom": col("status").isNull(),
            "undelivered": delivery_count == 0,
            "once": delivery_count == 1,
            "repeated": delivery_count > 1,
        }
    )
    return outbox.join(delivery_stats, "outbox_id", "full").select(
        "outbox_id",
        "event_type",
        col("status").alias("stored_status"),
        delivery_count.alias("deliveries"),
        verdict.alias("verdict"),
        "first_delivered_at",
    )


def total_deliveries(audit: DataFrame) -> DataFrame:
    """Summarize ``audit_deliveries`` in one row: total and unique deliveries, and ids per issue."""
    return audit.agg(
        or_zero(F.sum("deliveries")).alias("total_deliveries"),
        count_if(col("deliveries") > 0).alias("unique_deliveries"),
        *(
            count_if(col("verdict") == verdict).alias(verdict)
            for verdict in ("undelivered", "repeated", "phantom")
        ),
    )


def compute_delivery_lags(outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Compute commit-to-first-delivery lag percentiles (microseconds) per business day and type."""
    first_deliveries = (
        delivery_log.filter(is_delivery())
        .groupBy("outbox_id")
        .agg(F.min("logged_at").alias("first_at"))
    )
    lags = truncate_lineage(
        outbox.join(first_deliveries, "outbox_id", "left").select(
            business_day("created_at").alias("business_day"),
            "event_type",
            micros_between("created_at", "first_at").alias("lag"),
        )
    )
    group_columns = ["business_day", "event_type"]
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "worst_us": 100}
    undelivered_count = count_if(col("lag").isNull())
    return compute_exact_percentiles(
        lags, group_columns, "lag", percentiles, undelivered=undelivered_count
    ).select(
        *group_columns, col("measured").alias("delivered"), "undelivered", *percentiles
    )


def find_order_event_mismatches(
    versions: DataFrame, outbox: DataFrame, retention_start: datetime
) -> DataFrame:
    """Find order ids with a missing, duplicate or orphaned OrderPlaced event."""
    placed_events = outbox.filter(col("event_type") == "OrderPlaced").select(
        col("aggregate_id").alias("order_id"), lit(True).alias("announced")
    )
    event_count = count("announced")
    created_at = F.min("created_at")
    issue = first_matching_condition(
        {
            "no_order": created_at.isNull(),
            "repeated_event": event_count > 1,
            "no_event": (event_count == 0)
            & (created_at >= timestamp_lit(retention_start)),
        }
    )
    return (
        versions.select("order_id", "created_at")
        .unionByName(placed_events, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            issue.alias("issue"),
            event_count.alias("announcements"),
            created_at.alias("created_at"),
        )
        .dropna(subset="issue")
    )


def outbox_backlog(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report the pending backlog, stuck enqueued rows and growth in failures."""
    return summarize_backlog(read_table(spark, data_dir, "event_outbox"), now)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as undelivered, delivered once, redelivered or lacking an outbox row."""
    return audit_deliveries(*_read_outbox_and_log(spark, data_dir))


def delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total deliveries, unique deliveries and events flagged by the delivery audit."""
    return total_deliveries(delivery_audit(spark, data_dir))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentiles of the lag from commit to first delivery, per day and event type."""
    return compute_delivery_lags(*_read_outbox_and_log(spark, data_dir))


def order_outbox_consistency(
    spark: SparkSession,
    data_dir: str,
    retention_start: datetime = OUTBOX_RETENTION_START,
) -> DataFrame:
    """Reconcile orders with the outbox to find missing, duplicate and orphaned events."""
    versions = union_versions(*read_snapshot_and_changes(spark, data_dir))
    outbox = read_table(spark, data_dir, "event_outbox")
    return find_order_event_mismatches(versions, outbox, retention_start)


def _read_outbox_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "event_outbox"), read_table(
        spark, data_dir, "delivery_log"
    )
