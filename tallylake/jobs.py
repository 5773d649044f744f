"""Batch job entry points for schedulers, with every table identified by its location.

Each job opens its tables and delegates to the underlying implementation. Inputs can be Parquet,
JSON Lines or database tables. Streaming jobs already accept locations directly.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.defaults import FUNNEL_STEPS
from tallylake.lake import costs
from tallylake.lake.summary import refresh_summary, summary_table
from tallylake.orders import extracts, history
from tallylake.outbox import upkeep
from tallylake.promotions import discounts
from tallylake.reconcile import gaps, routing
from tallylake.sources import schemas
from tallylake.sources.footers import list_files, read_footers
from tallylake.sources.lakes import detect_day_partition_key, read_lake
from tallylake.sources.stored import StoredTable
from tallylake.sources.tables import read_source
from tallylake.traffic import features, rollout


def refresh_daily_summary(
    spark: SparkSession, arrivals: str, summary: str, refresh_no: int
) -> int:
    """Add new events to the summary, idempotently per ``refresh_no``; return the rows written."""
    return refresh_summary(
        summary_table(spark, summary), read_lake(spark, arrivals), refresh_no
    )


def measure_scan(
    spark: SparkSession, lake: str, day: date, columns: Sequence[str]
) -> DataFrame:
    """Compute the bytes scanned to read ``columns`` for one day, using Parquet footers."""
    footers = read_footers(
        spark,
        lake,
        col("path").contains(f"/{detect_day_partition_key(spark, lake)}={day}/"),
    )
    return costs.compute_projection_costs(footers, {", ".join(columns): columns})


def inventory_folder(spark: SparkSession, location: str) -> DataFrame:
    """Report file counts and sizes for every folder in ``location``, from the file listing only."""
    return costs.build_folder_inventory(list_files(spark, location))


def dump_order_table(
    spark: SparkSession, source: str, destination: str, label: str
) -> int:
    """Overwrite the dump named ``label`` with the full order table; return the row count."""
    return extracts.dump_orders(
        read_source(spark, source, schemas.ORDER), destination, label
    )


def poll_order_table(
    spark: SparkSession,
    source: str,
    destination: str,
    label: str,
    mark: datetime | None = None,
) -> extracts.PollResult:
    """Extract the orders updated since the last poll, or since the high-water mark ``mark``."""
    return extracts.poll_orders(
        read_source(spark, source, schemas.ORDER), destination, label, mark
    )


def build_order_history(
    spark: SparkSession, snapshot: str, changes: str, target: str, dumped_at: datetime
) -> int:
    """Rebuild the order history table; return the number of order versions."""
    return history.rebuild_history(
        history.history_table(spark, target),
        read_source(spark, snapshot, schemas.ORDER),
        read_source(spark, changes, schemas.ORDER_CHANGES),
        dumped_at,
    )


def load_outbox(spark: SparkSession, source: str, outbox: str) -> int:
    """Insert the ``source`` rows missing from the stored outbox; return the number inserted."""
    source_df = read_source(spark, source, schemas.EVENT_OUTBOX)
    return upkeep.outbox_table(spark, outbox).insert_missing(source_df)


def sweep_outbox(
    spark: SparkSession,
    outbox: str,
    queue: str,
    now: datetime,
    stale_after: timedelta = upkeep.STALE_AFTER,
    batch_size: int = upkeep.SWEEP_BATCH_SIZE,
) -> DataFrame:
    """Requeue the first ``batch_size`` stale pending rows."""
    tables = upkeep.outbox_table(spark, outbox), upkeep.queue_table(spark, queue)
    return upkeep.sweep_stale_rows(*tables, now, stale_after, batch_size)


def update_outbox(spark: SparkSession, outbox: str, log: str) -> int:
    """Merge statuses from the delivery log into the outbox; return the number of rows changed."""
    delivery_log = read_source(spark, log, schemas.DELIVERY_LOG)
    return upkeep.merge_statuses(upkeep.outbox_table(spark, outbox), delivery_log)


def clean_outbox(
    spark: SparkSession,
    outbox: str,
    now: datetime,
    retention: timedelta = upkeep.RETENTION,
) -> int:
    """Purge completed outbox rows past the retention period; return the number deleted."""
    return upkeep.purge_completed_rows(
        upkeep.outbox_table(spark, outbox), now, retention
    )


def load_discount_links(spark: SparkSession, catalog: str, links: str) -> int:
    """Overwrite the link table with the links listed in the catalog; return the link count."""
    items = read_source(spark, catalog, schemas.CATALOG_ITEMS)
    return discounts.link_table(spark, links).replace(
        discounts.explode_catalog_links(items)
    )


def link_discounts(
    spark: SparkSession,
    catalog: str,
    links: str,
    now: datetime,
    conditions: Mapping[int, int] = discounts.MIN_PRICE_BY_CONDITION,
) -> discounts.ReevaluationResult:
    """Link items to the conditions whose minimum price they meet, unless another run is active."""
    items = read_source(spark, catalog, "item_id bigint, price int")
    return discounts.reevaluate_links(
        discounts.link_table(spark, links), items, conditions, now
    )


def repair_discount_links(spark: SparkSession, links: str) -> DataFrame:
    """Deduplicate links by item and condition, keeping the earliest, and report the duplicates."""
    return discounts.deduplicate_links(discounts.link_table(spark, links))


def reconcile_routes(
    spark: SparkSession,
    lake: str,
    tool: str,
    day: date | None = None,
    funnel: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Reconcile counts between the two ``route_events`` sinks, for one day or all days."""
    events = routing.read_routed_events(spark, lake, day and [day])
    return gaps.reconcile_counts(
        events, routing.tool_events_table(spark, tool).read(), day, funnel
    )


def resend_to_tool(
    spark: SparkSession,
    lake: str,
    tool: str,
    days: Sequence[date],
    funnel: Sequence[str] = FUNNEL_STEPS,
) -> routing.ResendResult:
    """Backfill the tool for ``days`` from the ``route_events`` lake, adding only missing events."""
    events = routing.read_routed_events(spark, lake, days)
    return routing.resend_events(
        routing.tool_events_table(spark, tool), events, days, funnel
    )


def gate_features(spark: SparkSession, log: str, rules: str) -> DataFrame:
    """Evaluate feature flags for each logged request, using the rules in a JSON Lines file."""
    requests = read_source(spark, log, schemas.REQUEST_LOG)
    return features.evaluate_request_flags(requests, features.read_rules(spark, rules))


def compare_rule_files(spark: SparkSession, log: str, old: str, new: str) -> DataFrame:
    """Report the logged clients and features affected by moving from ``old`` to ``new`` rules."""
    clients = features.get_observed_clients(
        read_source(spark, log, schemas.REQUEST_LOG)
    )
    rule_sets = (features.read_rules(spark, location) for location in (old, new))
    return features.compare_rules(clients, *rule_sets)


def check_proposed_rules(spark: SparkSession, log: str, proposals: str) -> DataFrame:
    """Validate proposed feature rules and report each issue with the logged requests it affects."""
    requests = read_source(spark, log, schemas.REQUEST_LOG)
    return rollout.check_proposals(
        read_source(spark, proposals, rollout.PROPOSAL_SCHEMA), requests
    )


def compact_stored_table(spark: SparkSession, table: str) -> int:
    """Compact a stored table and return its row count. Call only between runs of its job."""
    return StoredTable.open(spark, table).compact()


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of any table maintained by a job."""
    return StoredTable.open(spark, table).read()


def list_expirable(spark: SparkSession, table: str) -> list[str]:
    """List the folders a stored table no longer uses, so its owner can expire them."""
    return StoredTable.open(spark, table).unused_folders()
