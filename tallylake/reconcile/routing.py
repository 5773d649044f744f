"""Route all events to the lake and only funnel events to the analytics tool, which bills per event.

The lake is the source of truth and the tool holds a copy. Each route is a separate stream with its
own checkpoint, so a tool failure cannot block or roll back a write to the lake.
"""

import logging
import operator
from collections.abc import Sequence
from datetime import date, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, lit, when

from tallylake.defaults import FUNNEL_STEPS
from tallylake.functions.clock import ISO_UTC_FORMAT, business_day
from tallylake.functions.columns import or_zero
from tallylake.operators.picks import first_per_key
from tallylake.session import run_concurrently, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.files import JSON_LINES, read_files
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import read_table, table_path
from tallylake.streaming.runner import (
    COUNTS,
    Counts,
    StreamRun,
    run_batches,
    run_stream,
)

log = logging.getLogger(__name__)

NIGHTLY_DOWNTIME = (time(1), time(1, 30))

TOOL_EVENTS_SCHEMA = "event_id string, name string, event_day date, resent boolean"
SENDS_SCHEMA = "batch_no bigint, business_day date, to_tool bigint, tool_failed bigint"


class RouteRuns(NamedTuple):
    lake: StreamRun
    tool: StreamRun


class ResendResult(NamedTuple):
    before: int
    after: int


def filter_funnel_events(
    events: DataFrame, funnel: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    return events.filter(col("name").isin(list(funnel)))


def tool_events_table(spark: SparkSession, tool: str) -> StoredTable:
    """Return the tool's events table, keyed by event ID so that resends are deduplicated."""
    return StoredTable(spark, f"{tool}/events", TOOL_EVENTS_SCHEMA, key=["event_id"])


def sends_table(spark: SparkSession, state: str) -> StoredTable:
    return StoredTable(spark, f"{state}/sends", SENDS_SCHEMA)


def in_downtime(timestamp_col: str, downtime: Sequence[time]) -> Column:
    """Check whether a send time falls in the daily ``downtime`` window, ``[start, end)``."""
    if not downtime:
        return lit(False)
    start, end = downtime
    started, ended = (
        date_format(timestamp_col, "HH:mm:ss") >= bound.isoformat()
        for bound in downtime
    )
    return started & ~ended if start <= end else started | ~ended


def send_events(
    tool_table: StoredTable,
    events: DataFrame,
    batch_id: BatchId | None = None,
    resent: bool = False,
) -> int:
    """Send the earliest received event per ID to the tool and return the number of new events."""
    sends_df = events.select("event_id", "name", "received_at")
    earliest_df = first_per_key(sends_df, ["event_id"], ["received_at"])
    tool_columns = {"event_day": business_day("received_at"), "resent": lit(resent)}
    return tool_table.insert_missing(earliest_df.withColumns(tool_columns), batch_id)


def route_events(
    spark: SparkSession,
    source: str,
    lake: str,
    tool: str,
    state: str,
    funnel: Sequence[str] = FUNNEL_STEPS,
    downtime: Sequence[time] = (),
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> RouteRuns:
    """Run both routes. Failed sends are counted in ``sends_table`` and left for ``resend_events``.

    ``downtime`` is the UTC start and end of a daily window in which the tool is unavailable.
    """
    events = read_stream(spark, source, schemas.LAKE_EVENTS, pace).drop("dt")
    sends_df = filter_funnel_events(events, funnel).select(
        "event_id",
        "name",
        "received_at",
        in_downtime("received_at", downtime).alias("failed"),
    )
    routes = (
        partial(_route_to_lake, events, lake, f"{state}/lake", pace),
        partial(_route_to_tool, sends_df, tool, state, pace),
    )
    return RouteRuns(*run_concurrently(spark, operator.call, routes))


def read_routed_events(
    spark: SparkSession, lake: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the events ``route_events`` wrote to the lake, optionally only the partitions for ``days``."""
    events = read_files(spark, lake, f"{schemas.EVENT}, business_day date", JSON_LINES)
    return (
        events if days is None else events.filter(col("business_day").isin(list(days)))
    )


def build_route_report(
    spark: SparkSession, lake: str, tool: str, state: str
) -> DataFrame:
    """Count lake rows, successful and failed sends, and stored tool events per business day."""
    one = lit(1).cast("bigint")
    lake_df = read_routed_events(spark, lake)
    tool_df = (
        tool_events_table(spark, tool)
        .read()
        .withColumnRenamed("event_day", "business_day")
    )
    count_columns = ("to_lake", "to_tool", "tool_failed", "tool_stored")
    return (
        sends_table(spark, state)
        .read()
        .unionByName(lake_df.select("business_day", one.alias("to_lake")), True)
        .unionByName(tool_df.select("business_day", one.alias("tool_stored")), True)
        .groupBy("business_day")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in count_columns))
    )


def resend_events(
    tool_table: StoredTable,
    events: DataFrame,
    days: Sequence[date] | None = None,
    funnel: Sequence[str] = FUNNEL_STEPS,
) -> ResendResult:
    """Resend funnel events for the given business days (default: all), inserting only missing IDs."""
    if days is not None:
        events = events.filter(business_day("received_at").isin(list(days)))
    count_before = tool_table.read().count()
    return ResendResult(
        count_before,
        count_before
        + send_events(tool_table, filter_funnel_events(events, funnel), resent=True),
    )


def compute_event_name_shares(
    events: DataFrame, funnel: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute each event name's share of daily volume and the daily share not sent to the tool."""
    day_window = Window.partitionBy("dt")
    daily_total = F.sum("events").over(day_window)
    daily_unsent = F.sum(when(col("in_funnel"), 0).otherwise(col("events"))).over(
        day_window
    )
    return (
        events.groupBy("dt", "name")
        .agg(
            count("*").alias("events"),
            col("name").isin(list(funnel)).alias("in_funnel"),
        )
        .withColumns(
            {
                "day_share": col("events") / daily_total,
                "day_saved_share": daily_unsent / daily_total,
            }
        )
    )


def dual_route_delivery(
    spark: SparkSession, data_dir: str, downtime: Sequence[time] = NIGHTLY_DOWNTIME
) -> DataFrame:
    """Send all events to the lake and funnel events to the tool, and count both per day."""
    work_dir = create_work_folder(spark, "routes")
    locations = [f"{work_dir}/{name}" for name in ("lake", "tool", "state")]
    route_events(
        spark, table_path(data_dir, "lake_events"), *locations, downtime=downtime
    )
    return build_route_report(spark, *locations)


def tool_resend_backfill(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Backfill the tool by resending the lake's funnel events, and return its updated contents."""
    tool_table = tool_events_table(spark, create_work_folder(spark, "tool"))
    tool_df = read_table(spark, data_dir, "tool_events")
    deduplicated_df = first_per_key(
        tool_df, ["event_id"], ["logged_at", "event_day", "name"]
    )
    tool_table.replace(deduplicated_df.withColumn("resent", lit(False)))
    resend_events(tool_table, read_table(spark, data_dir, "lake_events"), days)
    return tool_table.read()


def funnel_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event volume by name and the share saved by sending only funnel events."""
    return compute_event_name_shares(read_table(spark, data_dir, "lake_events"))


def _route_to_lake(
    events: DataFrame, lake: str, state: str, pace: TriggerConfig
) -> StreamRun:
    writer = (
        events.withColumn("business_day", business_day("received_at"))
        .observe(COUNTS, count("*").alias("to_lake"))
        .writeStream.format(JSON_LINES)
        .partitionBy("business_day")
        .options(path=lake, timestampNTZFormat=ISO_UTC_FORMAT)
    )
    return run_stream(writer, state, pace)


def _route_to_tool(
    stream: DataFrame, tool: str, state: str, pace: TriggerConfig
) -> StreamRun:
    spark = stream.sparkSession
    send_log = sends_table(spark, state)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        if send_log.has_applied(batch_id):
            return {}
        is_failed, stored_count = col("failed"), 0
        try:
            stored_count = send_events(
                tool_events_table(spark, tool), batch_df.filter(~is_failed), batch_id
            )
        except Exception:
            log.exception("the tool did not take batch %d", batch_id.number)
            is_failed = lit(True)
        per_day_df = batch_df.groupBy(
            business_day("received_at").alias("business_day")
        ).agg(
            count_if(~is_failed).alias("to_tool"),
            count_if(is_failed).alias("tool_failed"),
        )
        send_log.append(
            per_day_df.withColumn("batch_no", lit(batch_id.number)), batch_id
        )
        return {"tool_stored": stored_count}

    return run_batches(stream, process_batch, f"{state}/tool", pace)
