"""Deduplicate an event stream using a sliding TTL per event id.

Every occurrence of an id resets its TTL, even if it is dropped as a duplicate. Spark's
``dropDuplicatesWithinWatermark`` measures from the first occurrence instead, and its result depends
on micro-batch boundaries.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from tallylake.functions.clock import timestamp_lit, whole_intervals_between
from tallylake.functions.columns import or_false
from tallylake.operators.picks import first_per_key
from tallylake.session import create_work_folder
from tallylake.sources import schemas
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.hours import drop_expired_partitions, epoch_hour
from tallylake.streaming.runner import Counts, StreamRun, run_batches

DEDUP_TTL = timedelta(hours=24)

_EPOCH = datetime(1970, 1, 1)
_ARRIVAL_SCHEMA = "event_id string, received_at timestamp_ntz"


def deduplicated_events_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark,
        location,
        f"{_ARRIVAL_SCHEMA}, name string, user_id string, amount bigint",
    )


def dedup_state_table(spark: SparkSession, state: str) -> StoredTable:
    """Return the state table holding each id's last-seen time per batch, for unexpired hours."""
    schema = f"{_ARRIVAL_SCHEMA}, hour bigint"
    return StoredTable(
        spark, f"{state}/memory", schema, key=["event_id"], partition="hour"
    )


def deduplicate_arrivals(
    events_df: DataFrame, state_df: DataFrame, memory: timedelta
) -> DataFrame:
    """Return one copy of each event whose id was not already seen within the TTL (``memory``).

    Time is bucketed into periods of one TTL. Only an id's first event in a period can be emitted,
    and only its last affects the next period. Even a hot key is therefore reduced to one row per
    period before it is shuffled.
    """
    period = whole_intervals_between(timestamp_lit(_EPOCH), "received_at", memory)
    combined_df = events_df.withColumn("is_new", lit(True)).unionByName(state_df, True)
    first_per_period_df = first_per_key(
        combined_df.withColumn("period", period),
        ["event_id", "period"],
        ["received_at", "is_new"],
        last_arrival=F.max("received_at"),
    )
    prev_arrival = lag("last_arrival").over(
        Window.partitionBy("event_id").orderBy("period")
    )
    return (
        first_per_period_df.withColumn(
            "is_repeat", or_false(prev_arrival >= col("received_at") - lit(memory))
        )
        .filter(col("is_new") & ~col("is_repeat"))
        .select(events_df.columns)
    )


def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    memory: timedelta = DEDUP_TTL,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Append deduplicated events, assuming ``received_at`` order. Batches report ``passed``."""
    output_table = deduplicated_events_table(spark, output)
    state_table = dedup_state_table(spark, state)
    received_at = col("received_at")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        (max_received_at,) = batch_df.agg(F.max(received_at)).first()
        if max_received_at is None:
            return {"passed": 0}
        row_count = output_table.append(
            deduplicate_arrivals(batch_df, state_table.candidates(batch_df), memory),
            batch_id,
        )
        recent_df = batch_df.filter(
            received_at >= timestamp_lit(max_received_at - memory)
        )
        last_seen_df = recent_df.groupBy("event_id").agg(
            F.max(received_at).alias("received_at")
        )
        state_table.append(
            last_seen_df.withColumn("hour", epoch_hour(received_at)), batch_id
        )
        drop_expired_partitions(state_table, max_received_at - memory)
        return {"passed": row_count}

    events_df = read_stream(spark, source, schemas.LAKE_EVENTS, pace)
    columns = ["event_id", "received_at", "name", "user_id", "amount"]
    return run_batches(events_df.select(columns), process_batch, state, pace)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event stream deduplicated by event id with a 24-hour TTL."""
    work_dir = create_work_folder(spark, "dedup")
    deduplicate(
        spark,
        table_path(data_dir, "lake_events"),
        f"{work_dir}/events",
        f"{work_dir}/state",
    )
    return deduplicated_events_table(spark, f"{work_dir}/events").read()
