"""The gateway route: ingest untrusted events from browsers.

Checks apply in order: sender, device quota, then entry. Only accepted entries consume quota.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallylake.functions.clock import format_iso, parse_iso
from tallylake.functions.columns import (
    with_pushdown_barrier,
    first_matching_condition,
    or_false,
    or_zero,
)
from tallylake.functions.json_fields import (
    as_string,
    field,
    is_filled_string,
    is_number,
)
from tallylake.functions.text import exceeds_utf16_length
from tallylake.ingest import landing
from tallylake.operators.joins import broadcast_if_small, join_on_keys
from tallylake.operators.picks import top_per_key
from tallylake.session import cached, create_work_folder
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

ROUTE = "gateway"

# Validation rules and limits.
ALLOWED_ORIGINS = ("https://example.com", "https://www.example.com")
BOT_USER_AGENT_PATTERN = "(?i)bot|crawler|spider|headless"
UUID_V4_PATTERN = (
    r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)
DEVICE_QUOTA = 40
MAX_EVENT_TYPE_LENGTH = 64
MAX_ENTRY_LENGTH = 32_768
MAX_CLOCK_LEAD = timedelta(minutes=5)

_ARRIVAL_ORDER = ("received_at", "request_id", "entry_no")


def sender_reject_reason(allowed_origins: Sequence[str]) -> Column:
    return first_matching_condition(
        {
            "bot": col("user_agent").rlike(BOT_USER_AGENT_PATTERN),
            "origin": ~or_false(col("origin").isin(list(allowed_origins))),
        }
    )


def field_reject_reason() -> Column:
    event_type = field("eventType")
    type_too_long = exceeds_utf16_length(as_string(event_type), MAX_EVENT_TYPE_LENGTH)
    return first_matching_condition(
        {
            "insert_id": ~or_false(as_string(field("insertId")).rlike(UUID_V4_PATTERN)),
            "event_type": ~is_filled_string(event_type) | type_too_long,
            "source_app": ~is_filled_string(field("sourceApp")),
            "schema_version": ~is_number(field("schemaVersion")),
        }
    )


def time_or_size_reject_reason() -> Column:
    return first_matching_condition(
        {
            "bad_time": col("occurred_at").isNull(),
            "future": col("occurred_at") > col("received_at") + lit(MAX_CLOCK_LEAD),
            "too_large": exceeds_utf16_length("text", MAX_ENTRY_LENGTH),
        }
    )


def validate_requests(
    requests: DataFrame, allowed_origins: Sequence[str] = ALLOWED_ORIGINS
) -> DataFrame:
    """Explode requests into entries and apply the stateless checks.

    ``refusal`` holds the sender-level reject reason, and ``flaw`` the entry-level one.
    """
    sender_checked = requests.withColumn(
        "refusal", sender_reject_reason(allowed_origins)
    )
    return (
        landing.entries_of(sender_checked.drop("route", "user_agent", "origin"))
        .withColumn(
            "occurred_at",
            with_pushdown_barrier(parse_iso(as_string(field("occurredAt")))),
        )
        .withColumn(
            "flaw", coalesce(field_reject_reason(), time_or_size_reject_reason())
        )
        .drop("occurred_at")
    )


def compute_quota_usage(
    entries: DataFrame, quota: int, prior_usage: DataFrame
) -> DataFrame:
    """Compute each device's newly ``admitted`` entries and its remaining quota (``left``).

    ``prior_usage`` holds the quota that devices have already ``used``. Only arrival positions are
    shuffled, at most ``quota`` per device and task, regardless of how much a device sends.
    """
    valid_entries = entries.filter(col("refusal").isNull() & col("flaw").isNull())
    positions = valid_entries.select(
        "device_id", struct(*_ARRIVAL_ORDER).alias("position")
    )
    remaining_quota = greatest(quota - or_zero(F.sum("used")), lit(0)).cast("int")
    admitted = F.slice(sort_array(collect_list("position")), 1, remaining_quota)
    return (
        top_per_key(positions, ["device_id"], ["position"], quota)
        .unionByName(prior_usage, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            admitted.alias("admitted"), (remaining_quota - size(admitted)).alias("left")
        )
    )


def apply_quota(entries: DataFrame, usage: DataFrame) -> DataFrame:
    """Enforce the quota on validated entries and add the final ``reason``, null if accepted."""
    cutoff = {
        f"last_{name}": try_element_at("admitted", lit(-1))[name]
        for name in _ARRIVAL_ORDER
    }
    exhausted = broadcast_if_small(
        usage.filter(col("left") == 0).withColumns(cutoff).drop("admitted")
    )
    # If this batch admitted nothing for a device, its cutoff is all nulls and so sorts first.
    is_over_quota = col("left").isNotNull() & (
        struct(*_ARRIVAL_ORDER) > struct(*cutoff)
    )
    reason = coalesce("refusal", when(is_over_quota, "quota"), "flaw")
    return join_on_keys(entries, exhausted, ["device_id"], "left").withColumn(
        "reason", reason
    )


def run_gateway(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    allowed_origins: Sequence[str] = ALLOWED_ORIGINS,
    quota: int = DEVICE_QUOTA,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Validate, timestamp and land browser events, partitioned by the UTC date they were received.

    Each batch reports ``accepted`` and ``rejected`` counts.
    """
    if quota < 1:
        raise ValueError("the quota must admit at least one entry")
    # One row per batch in which a device consumed quota, so at most ``quota`` rows per device.
    usage_table = StoredTable(
        spark, f"{state}/devices", "device_id string, used bigint", ["device_id"]
    )

    def process_batch(requests: DataFrame, batch_id: BatchId) -> Counts:
        if usage_table.has_applied(batch_id):
            return {}
        entries = validate_requests(requests, allowed_origins)
        with cached(
            compute_quota_usage(entries, quota, usage_table.lookup(requests))
        ) as usage:
            lines = landing.as_lines(
                apply_quota(entries, usage),
                folders={"dt": col("received_at").cast("date")},
                identity=["insertId"],
                stamps={"receivedAt": format_iso("received_at")},
            )
            counts = landing.land_batch(lines, output, batch_id)
            batch_usage = usage.withColumn("used", size("admitted"))
            usage_table.append(batch_usage.filter(col("used") > 0), batch_id)
        return counts

    return run_batches(
        landing.stream_requests(spark, source, ROUTE, pace), process_batch, state, pace
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the validation outcome of each entry written by ``run_gateway``."""
    return landing.read_landed(spark, output).select(
        "request_id", "entry_no", "outcome", "dt"
    )


def gateway_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bot, origin, quota and validity checks on browser events, and return each outcome."""
    work_dir = create_work_folder(spark, "gateway")
    source = table_path(data_dir, "ingest_requests")
    run_gateway(spark, source, f"{work_dir}/events", f"{work_dir}/state")
    return read_outcomes(spark, f"{work_dir}/events")
