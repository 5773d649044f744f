"""Registry of named commands: queries over a data directory, and jobs that take explicit paths."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import tallylake.jobs
from tallylake.ingest import collector, day_report, gateway, server, warehouse
from tallylake.lake import compaction, drift, nightly, refine, summary
from tallylake.orders import csv_ledger, csv_load, extracts, merge, revenue
from tallylake.outbox import relay
from tallylake.reconcile import routing
from tallylake.streaming import (
    counts,
    dead_letters,
    dedup,
    live_revenue,
    minute_quota,
    unconfirmed,
)

_QUERY_PACKAGES = (
    "ingest",
    "insights",
    "lake",
    "orders",
    "outbox",
    "promotions",
    "reconcile",
    "streaming",
    "traffic",
)

# Jobs defined outside ``tallylake.jobs``.
_JOBS = (
    collector.run_collector,
    gateway.run_gateway,
    server.run_server_route,
    day_report.land_and_count,
    day_report.count_landed,
    warehouse.load_archive,
    warehouse.reload_archive,
    warehouse.collect_and_report,
    refine.refine,
    summary.build_summary,
    summary.look_up_summary,
    nightly.run_nightly,
    compaction.compact_finished_days,
    compaction.compact_and_report,
    drift.find_drift,
    drift.compare_readers,
    drift.totals_across_types,
    extracts.capture_changes,
    merge.merge_orders,
    merge.current_orders,
    revenue.viewer_revenue,
    csv_load.load_exports,
    csv_ledger.load_with_ledger,
    relay.run_relay,
    relay.consume,
    relay.rewind,
    routing.route_events,
    counts.count_hourly,
    counts.watch_versions,
    dead_letters.collect_dead_letters,
    dedup.deduplicate,
    live_revenue.track_revenue,
    minute_quota.limit_devices,
    unconfirmed.watch_confirmations,
    unconfirmed.close_out,
)


def jobs() -> dict[str, Callable]:
    """Return the functions that take input, output and state paths, keyed by name."""
    return {job.__name__: job for job in _JOBS} | _get_public_functions(tallylake.jobs)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    packages = (
        importlib.import_module(f"tallylake.{name}") for name in _QUERY_PACKAGES
    )
    functions = (
        function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for function in _get_public_functions(
            importlib.import_module(module.name)
        ).values()
    )
    return {
        function.__name__: function for function in functions if _is_query(function)
    }


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
