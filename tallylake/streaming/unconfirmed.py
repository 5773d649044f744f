"""Streaming reconciliation: alert on funnel events that the analytics tool did not confirm in time.

Each stream is ordered by its own event time, and either may run ahead. A stream's clock is its
high watermark. A sent event is overdue once the tool's clock passes its deadline; a confirmation
expires once the lake's clock passes it. All other rows are kept in state. Matching uses an as-of
join, because a stream-stream join would be many-to-many for a heavily repeated event id.

During a full outage the tool's clock does not advance, so no event becomes overdue. The outage
shows up instead as lag between the two clocks, which every batch reports.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallylake.defaults import FUNNEL_STEPS
from tallylake.functions.clock import timestamp_lit, in_time_range
from tallylake.operators.asof import asof_join
from tallylake.reconcile.routing import filter_funnel_events
from tallylake.session import create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import literal_table, table_path
from tallylake.streaming.hours import drop_expired_partitions, epoch_hour
from tallylake.streaming.runner import Counts, StreamRun, run_batches

log = logging.getLogger(__name__)

CONFIRMATION_TIMEOUT = timedelta(minutes=10)

_SENT_EVENT_SCHEMA = "event_id string, received_at timestamp_ntz, name string"
_PROGRESS_SCHEMA = """
    lake_clock timestamp_ntz, tool_clock timestamp_ntz, judged_before timestamp_ntz,
    waiting bigint, since timestamp_ntz
"""


class ConfirmationProgress(NamedTuple):
    """Both high watermarks, the evaluation cutoff, and the number of sent events still pending."""

    lake_clock: datetime = datetime.min
    tool_clock: datetime = datetime.min
    judged_before: datetime = datetime.min
    waiting: int = 0
    since: datetime | None = None

    @property
    def lag(self) -> timedelta:
        """The tool's lag behind the lake, measured from the first event if it has never logged."""
        return max(
            self.lake_clock - max(self.tool_clock, self.since or datetime.min),
            timedelta(),
        )


def alerts_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the alerts table, partitioned by UTC date so duplicate checks prune earlier days."""
    key_columns = ["dt", "received_at", "event_id"]
    return StoredTable(
        spark, location, f"{_SENT_EVENT_SCHEMA}, dt date", key_columns, partition="dt"
    )


def pending_events_table(spark: SparkSession, state: str) -> StoredTable:
    """Return the state table of sent events (``received_at``) and confirmations (``logged_at``)."""
    schema = f"{_SENT_EVENT_SCHEMA}, logged_at timestamp_ntz, hour bigint"
    return StoredTable(spark, f"{state}/waiting", schema, partition="hour")


def find_unconfirmed_events(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Return the sent events not followed by a confirmation in ``events`` within ``deadline``."""
    sent_events = events.dropna(subset="received_at").drop("logged_at").distinct()
    confirmations = events.select("event_id", "logged_at").distinct()
    matched = asof_join(
        sent_events,
        confirmations,
        ["event_id"],
        "received_at",
        "logged_at",
        deadline,
        forward=True,
    )
    return matched.filter(col("match").isNull()).drop("match")


def watch_confirmations(
    spark: SparkSession,
    lake: str,
    tool: str,
    output: str,
    state: str,
    deadline: timedelta = CONFIRMATION_TIMEOUT,
    funnel: Sequence[str] = FUNNEL_STEPS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Append an alert for each overdue event that the tool has not confirmed.

    Each batch reports its alert count (``alerts``), its pending event count (``waiting``), and the
    tool's lag behind the lake in seconds. A lag that exceeds the deadline also logs a warning.
    """
    alerts = alerts_table(spark, output)
    pending_table = pending_events_table(spark, state)
    progress_table = _progress_table(spark, state)
    sent_at = col("received_at")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        if progress_table.has_applied(batch_id):
            return {}
        previous = _read_progress(progress_table)
        first_sent_at, *batch_clocks = batch_df.agg(
            F.min(sent_at), F.max(sent_at), F.max("logged_at")
        ).first()
        lake_clock, tool_clock = (
            max(new or old, old) for new, old in zip(batch_clocks, previous)
        )
        cutoff = max(tool_clock, datetime.min + deadline) - deadline
        retention_start = min(lake_clock, cutoff)
        is_due = in_time_range(sent_at, previous.judged_before, cutoff)

        # Prune the hourly partitions that accumulate past the tool's clock while it is stalled.
        last_hour = epoch_hour(timestamp_lit(retention_start + deadline))
        buffered = pending_table.read().filter(col("hour") <= last_hour).drop("hour")
        is_overdue = sent_at < timestamp_lit(cutoff)
        is_pending = sent_at >= timestamp_lit(cutoff)
        events = buffered.filter(is_due | sent_at.isNull()).unionByName(batch_df)
        alert_count = _insert_alerts(
            alerts,
            find_unconfirmed_events(events, deadline).filter(is_overdue),
            batch_id,
        )

        retained = batch_df.filter(
            is_pending | (col("logged_at") >= timestamp_lit(retention_start))
        ).distinct()
        pending_table.append(
            retained.withColumn("hour", epoch_hour(coalesce(sent_at, "logged_at"))),
            batch_id,
        )
        pending_count = (
            previous.waiting
            + retained.filter(is_pending).count()
            - buffered.filter(is_due).count()
        )
        progress = ConfirmationProgress(
            lake_clock,
            tool_clock,
            cutoff,
            pending_count,
            previous.since or first_sent_at,
        )
        progress_table.replace(
            literal_table(spark, [progress], _PROGRESS_SCHEMA), batch_id
        )
        drop_expired_partitions(pending_table, retention_start)

        if progress.lag > deadline:
            log.warning(
                "the tool is %s behind the lake; %d sends are waiting",
                progress.lag,
                pending_count,
            )
        return {
            "alerts": alert_count,
            "waiting": pending_count,
            "lag_s": int(progress.lag.total_seconds()),
        }

    sent_events = filter_funnel_events(
        read_stream(spark, lake, schemas.LAKE_EVENTS, pace), funnel
    )
    confirmations = read_stream(spark, tool, schemas.TOOL_EVENTS, pace)
    combined_stream = sent_events.select("event_id", "received_at", "name").unionByName(
        confirmations.select("event_id", "logged_at"), allowMissingColumns=True
    )
    return run_batches(combined_stream, process_batch, state, pace)


def close_out(
    spark: SparkSession,
    output: str,
    state: str,
    deadline: timedelta = CONFIRMATION_TIMEOUT,
) -> int:
    """Alert on unconfirmed events still pending after both streams have permanently ended."""
    cutoff = _read_progress(_progress_table(spark, state)).judged_before
    unconfirmed = find_unconfirmed_events(
        pending_events_table(spark, state).read().drop("hour"), deadline
    )
    pending_events = unconfirmed.filter(col("received_at") >= timestamp_lit(cutoff))
    return _insert_alerts(alerts_table(spark, output), pending_events)


def stream_unconfirmed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel events that the tool did not confirm within ten minutes."""
    work_dir = create_work_folder(spark, "unconfirmed")
    lake, tool = (table_path(data_dir, name) for name in ("lake_events", "tool_events"))
    output = f"{work_dir}/alerts"
    state = f"{work_dir}/state"
    watch_confirmations(spark, lake, tool, output, state)
    close_out(spark, output, state)
    return alerts_table(spark, output).read().drop("dt")


def _progress_table(spark: SparkSession, state: str) -> StoredTable:
    return StoredTable(spark, f"{state}/progress", _PROGRESS_SCHEMA)


def _read_progress(table: StoredTable) -> ConfirmationProgress:
    return (
        ConfirmationProgress()
        if table.is_new
        else ConfirmationProgress(**table.read().toArrow().to_pylist()[0])
    )


def _insert_alerts(
    alerts: StoredTable, events: DataFrame, batch_id: BatchId | None = None
) -> int:
    return alerts.insert_missing(
        events.withColumn("dt", col("received_at").cast("date")), batch_id
    )
