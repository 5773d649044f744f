"""Event policy: the allowed publishers, queue and deduplication key of each event type."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    is_variant_null,
    length,
    lit,
    when,
)

from tallylake.functions.columns import first_matching_condition, or_false
from tallylake.functions.json_fields import (
    as_integer_text,
    as_string,
    field,
    with_fields,
)
from tallylake.functions.text import uri_component
from tallylake.operators.running import least, with_window_columns
from tallylake.outbox.progress import is_enqueue
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table


class EventRule(NamedTuple):
    """Rule for one event type. ``identity`` lists the payload fields of its dedup key, if any."""

    publishers: Sequence[str]
    queue: str
    identity: Sequence[str] = ()


type Policy = Mapping[str, EventRule]

# The shop's event types.
POLICY: Policy = {
    "OrderPlaced": EventRule(["order-api"], "order-placed", ["orderId"]),
    "OrderCancelled": EventRule(
        ["order-api", "job"], "order-cancelled", ["orderId", "reason"]
    ),
    "ShipmentReady": EventRule(["partner-api"], "shipment-ready"),
}
MAX_KEY_LENGTH = 160


class PolicyError(ValueError):
    """Raised when the declared policy is invalid."""


def validate_policy(policy: Policy) -> None:
    """Reject types with no publisher, and shared queues, whose workers would compete for events."""
    queue_counts = Counter(rule.queue for rule in policy.values())
    errors = [
        f"{name} has no publisher"
        for name, rule in policy.items()
        if not rule.publishers
    ]
    errors += [
        f"{n} types share the queue {queue}"
        for queue, n in queue_counts.items()
        if n > 1
    ]
    if errors:
        raise PolicyError("; ".join(errors))


def find_violations(outbox: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Return rows with an unknown event type or an unauthorized publisher."""
    event_type = col("event_type")
    publisher = col("publisher")
    is_allowed = lit(False)
    for name, rule in policy.items():
        is_allowed |= (event_type == name) & publisher.isin(list(rule.publishers))
    violation = first_matching_condition(
        {
            "unknown_type": ~event_type.isin(list(policy)),
            "not_allowed": ~or_false(is_allowed),
        }
    )
    checked = outbox.select(
        "outbox_id", event_type, publisher, violation.alias("violation")
    )
    return checked.dropna(subset="violation")


def summarize_queue_usage(outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Count enqueued events per queue and event type, and flag queues shared by several types."""
    enqueued = (
        delivery_log.filter(is_enqueue()).select("outbox_id", "queue_name").distinct()
    )
    return (
        enqueued.join(outbox, "outbox_id")
        .groupBy("queue_name", "event_type")
        .agg(count("*").alias("outbox_rows"))
        .withColumn("types_on_queue", count("*").over(Window.partitionBy("queue_name")))
        .withColumn("shared", col("types_on_queue") > 1)
    )


def dedup_key(event_type: Column, *parts: Column) -> Column:
    """Join the event type and key parts with colons, URI-encoding parts to prevent collisions."""
    return concat_ws(":", event_type, *map(uri_component, parts))


def find_duplicate_events(outbox: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Return each keyed event's idempotency key and the first outbox id with that key."""
    event_type = col("event_type")
    key_fields_by_type = {
        name: rule.identity for name, rule in policy.items() if rule.identity
    }
    key = coalesce(
        *(
            when(
                event_type == name,
                dedup_key(event_type, *map(_format_key_field, key_fields)),
            )
            for name, key_fields in key_fields_by_type.items()
        )
    )
    event_keys = truncate_lineage(
        with_fields(outbox.filter(event_type.isin(list(key_fields_by_type))), "payload")
        .withColumn("key", key)
        .withColumn("dedup_key", when(length("key") <= MAX_KEY_LENGTH, col("key")))
        .select("outbox_id", "dedup_key")
    )
    has_key = col("dedup_key").isNotNull()
    first_id = col("first_outbox_id")
    outcome = first_matching_condition(
        {
            "too_long": ~has_key,
            "first": col("outbox_id") == first_id,
            "repeat": lit(True),
        }
    )
    min_id_per_key = least(when(has_key, col("outbox_id")))
    return with_window_columns(
        event_keys, ["dedup_key"], ["outbox_id"], first_outbox_id=min_id_per_key
    ).select("outbox_id", "dedup_key", outcome.alias("outcome"), first_id)


def publisher_violations(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Report outbox events whose publisher is not authorized by the policy."""
    return find_violations(read_table(spark, data_dir, "event_outbox"), policy)


def queue_policy_check(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Check that no two event types share a queue, in the policy and then in the delivery log."""
    validate_policy(policy)
    outbox = read_table(spark, data_dir, "event_outbox")
    return summarize_queue_usage(outbox, read_table(spark, data_dir, "delivery_log"))


def outbox_dedup_keys(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Compute idempotency keys for outbox events and flag duplicates."""
    return find_duplicate_events(read_table(spark, data_dir, "event_outbox"), policy)


def _format_key_field(name: str) -> Column:
    """Format a payload field the same way the publishing services do in their keys."""
    value = field(name)
    return coalesce(
        as_string(value),
        as_integer_text(value),
        when(is_variant_null(value), "null"),
        lit("undefined"),
    )
