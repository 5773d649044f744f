"""Nightly pipeline for one lake: refine, compact, summarise and report viewer revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.defaults import CHECKOUT_VIEW, TODAY
from tallylake.functions.columns import sum_where
from tallylake.lake.compaction import compact_finished_days
from tallylake.lake.refine import land_raw, refine
from tallylake.lake.summary import build_summary, summary_table
from tallylake.orders.revenue import viewer_revenue
from tallylake.session import create_work_folder
from tallylake.sources.tables import read_table, table_path


def run_nightly(
    spark: SparkSession,
    raw: str,
    lake: str,
    summary: str,
    today: date,
    orders: Sequence[str],
) -> DataFrame:
    """Rebuild the lake and its summary from raw events and return metrics per business day.

    Partitions before ``today`` are compacted. Event counts come only from the summary, while
    viewers come from the lake. ``orders`` lists the paths of any order snapshots and change logs.
    The run is idempotent.
    """
    refine(spark, raw, lake)
    compact_finished_days(spark, lake, today)
    build_summary(spark, lake, summary)
    checkout_views = sum_where(col("name") == CHECKOUT_VIEW, "events")
    return (
        summary_table(spark, summary)
        .read()
        .groupBy("dt")
        .agg(F.sum("events").alias("events"), checkout_views.alias("checkout_views"))
        .join(viewer_revenue(spark, lake, orders), "dt")
        .withColumnRenamed("dt", "dt_kst")
    )


def raw_to_revenue_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report events, checkout viewers and their revenue per business day from raw JSON lines."""
    work_dir = create_work_folder(spark, "nightly")
    raw, lake, summary = (f"{work_dir}/{name}" for name in ("raw", "lake", "summary"))
    land_raw(read_table(spark, data_dir, "lake_events"), raw)
    order_paths = [
        table_path(data_dir, name) for name in ("order_snapshot", "order_changes")
    ]
    return run_nightly(spark, raw, lake, summary, today, order_paths)
