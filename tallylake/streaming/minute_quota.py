"""Rate-limit the gateway request stream per device, using fixed one-minute windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tallylake.functions.clock import minute_start
from tallylake.ingest import gateway, landing
from tallylake.operators.quotas import allocate_quota
from tallylake.session import create_work_folder
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

MAX_ENTRIES_PER_MINUTE = 5

_COUNTER_KEY_SCHEMA = "device_id string, minute_start timestamp_ntz"
_COUNTER_KEY = ["device_id", "minute_start"]


def admissions_table(spark: SparkSession, location: str) -> StoredTable:
    schema = (
        f"request_id bigint, {_COUNTER_KEY_SCHEMA}, admitted bigint, refused bigint"
    )
    return StoredTable(spark, location, schema)


def counters_table(spark: SparkSession, state: str) -> StoredTable:
    """Return the state table holding each device's quota usage for the open one-minute window."""
    return StoredTable(
        spark, f"{state}/counters", f"{_COUNTER_KEY_SCHEMA}, used bigint"
    )


def limit_devices(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    quota: int = MAX_ENTRIES_PER_MINUTE,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Admit each request's entries until the quota is exhausted. Batches report ``requests``."""
    output_table = admissions_table(spark, output)
    state_table = counters_table(spark, state)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        prior_usage_df = state_table.read()
        order_by = ["received_at", "request_id"]
        allocated_df = allocate_quota(
            batch_df, _COUNTER_KEY, order_by, "entries", quota, prior_usage_df
        )
        outcome_cols = {
            "admitted": col("granted"),
            "refused": col("entries") - col("granted"),
        }
        request_count = output_table.append(
            allocated_df.withColumns(outcome_cols), batch_id
        )
        requested_usage_df = batch_df.withColumnRenamed("entries", "used").select(
            prior_usage_df.columns
        )
        state_table.replace(
            _get_open_minute_counters(
                prior_usage_df.unionByName(requested_usage_df), quota
            ),
            batch_id,
        )
        return {"requests": request_count}

    requests_df = landing.stream_requests(spark, source, gateway.ROUTE, pace).select(
        "request_id",
        "device_id",
        "received_at",
        minute_start("received_at").alias("minute_start"),
        landing.entry_count().alias("entries"),
    )
    return run_batches(requests_df, process_batch, state, pace)


def stream_device_minute_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted and refused entry counts per gateway request under the device rate limit."""
    work_dir = create_work_folder(spark, "minute-quota")
    source = table_path(data_dir, "ingest_requests")
    limit_devices(spark, source, f"{work_dir}/admissions", f"{work_dir}/state")
    return admissions_table(spark, f"{work_dir}/admissions").read()


def _get_open_minute_counters(usage_df: DataFrame, quota: int) -> DataFrame:
    return (
        usage_df.filter(
            col("minute_start") == usage_df.agg(F.max("minute_start")).scalar()
        )
        .groupBy(_COUNTER_KEY)
        .agg(least(F.sum("used"), lit(quota)).alias("used"))
    )
