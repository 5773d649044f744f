"""Pre-aggregate counts and amounts by day and event name so most queries avoid a lake scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallylake.defaults import CHECKOUT_VIEW, REPORT_DAY
from tallylake.functions.columns import or_zero
from tallylake.session import cached, create_work_folder
from tallylake.sources.commits import BatchId
from tallylake.sources.lakes import read_lake
from tallylake.sources.stored import StoredTable
from tallylake.sources.tables import read_table, table_path

# refresh_no identifies the refresh that last wrote the row's partition, or 0 for a full build.
SUMMARY_SCHEMA = "dt date, name string, events bigint, amount bigint, added_events bigint, refresh_no int"


def summary_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, SUMMARY_SCHEMA, key=["dt", "name"], partition="dt"
    )


def summarise(events: DataFrame) -> DataFrame:
    return events.groupBy("dt", "name").agg(
        count("*").alias("events"), F.sum("amount").alias("amount")
    )


def rebuild_summary(summary: StoredTable, events: DataFrame) -> int:
    """Rebuild the summary from ``events`` and return its row count."""
    initial_metadata = {"added_events": lit(0), "refresh_no": lit(0)}
    return summary.start_over(summarise(events).withColumns(initial_metadata))


def build_summary(spark: SparkSession, lake: str, summary: str) -> int:
    """Rebuild the summary from the entire lake and return its row count."""
    return rebuild_summary(summary_table(spark, summary), read_lake(spark, lake))


def refresh_summary(
    summary: StoredTable, new_events: DataFrame, refresh_no: int
) -> int:
    """Merge new events into the summary and return the number of rows written.

    Only affected partitions are rewritten, and the lake is not read. Refreshes are numbered from 1
    and may arrive in any order. Each is applied once since the last rebuild, so reruns are
    idempotent.
    """
    batch_id = BatchId(f"refresh-{refresh_no}", 0)
    if summary.has_applied(batch_id):
        return 0
    with cached(
        summarise(new_events).withColumn("added_events", col("events"))
    ) as increment_df:
        existing_df = (
            summary.read()
            .join(increment_df, "dt", "left_semi")
            .withColumn("added_events", lit(0))
        )
        merged_df = (
            increment_df.unionByName(existing_df.select(increment_df.columns))
            .groupBy("dt", "name")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("events", "amount", "added_events")
                )
            )
        )
        return summary.upsert(
            merged_df.withColumn("refresh_no", lit(refresh_no)), batch_id
        )


def build_refresh_report(summary: DataFrame, refresh_no: int) -> DataFrame:
    """Annotate the summary with the days updated and events added by its latest refresh."""
    is_refreshed = col("refresh_no") == refresh_no
    added_events = when(is_refreshed, col("added_events")).otherwise(0)
    return summary.withColumns(
        {"added_events": added_events, "day_refreshed": is_refreshed}
    ).drop("refresh_no")


def look_up_event_count(summary: DataFrame, day: date, name: str) -> DataFrame:
    """Return one row with the event count for ``day`` and ``name``, which is 0 if none match."""
    matching_df = summary.filter((col("dt") == day) & (col("name") == name))
    return matching_df.agg(
        lit(day).alias("dt"),
        lit(name).alias("name"),
        or_zero(F.sum("events")).alias("events"),
    )


def look_up_summary(
    spark: SparkSession, summary: str, day: date, name: str
) -> DataFrame:
    """Look up an event count in a stored summary, reading only the partition for ``day``."""
    return look_up_event_count(StoredTable.open(spark, summary).read(), day, name)


def daily_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of event counts and amounts per day and name."""
    location = create_work_folder(spark, "summary")
    build_summary(spark, table_path(data_dir, "lake_events"), location)
    return (
        summary_table(spark, location).read().select("dt", "name", "events", "amount")
    )


def daily_summary_lookup(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    name: str = CHECKOUT_VIEW,
) -> DataFrame:
    """Look up the event count for a day and name in the data directory's ``daily_summary``.

    The lake is read only if the summary does not exist, and then only for the requested day.
    """
    summary_path = f"{data_dir}/daily_summary"
    if summary_table(spark, summary_path).is_new:
        summary_path = create_work_folder(spark, "summary")
        events = read_table(spark, data_dir, "lake_events")
        rebuild_summary(
            summary_table(spark, summary_path), events.filter(col("dt") == day)
        )
    return look_up_summary(spark, summary_path, day, name)
