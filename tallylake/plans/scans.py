"""Scan metrics of an executed query.

File sizes only estimate what a query reads; confirming partition pruning takes the executed plan.
This requires a classic session, as Spark Connect does not expose the plan.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ScanMetrics(NamedTuple):
    """Metrics for one file scan.

    ``rows`` counts the rows decoded after partition pruning and row group skipping.
    """

    columns: tuple[str, ...]
    pruned: bool
    folders: int
    files: int
    rows: int


def get_scan_metrics(executed_df: DataFrame) -> list[ScanMetrics]:
    """Return metrics for each file scan. Call after ``collect`` or ``execute_and_count``."""
    return [
        _extract_scan_metrics(node)
        for node in _iter_scan_nodes(executed_df._jdf.queryExecution().executedPlan())
    ]


def execute_and_count(df: DataFrame) -> int:
    """Execute ``df`` without column pruning and count its rows without collecting them."""
    return df._jdf.queryExecution().toRdd().count()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _iter_scan_nodes(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_scan_nodes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_scan_nodes(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _iter_scan_nodes(children.apply(index))


def _extract_scan_metrics(node) -> ScanMetrics:
    metrics = node.metrics()

    def get_metric(name: str) -> int:
        return metrics.apply(name).value() if metrics.contains(name) else 0

    return ScanMetrics(
        columns=tuple(node.requiredSchema().fieldNames()),
        pruned=node.partitionFilters().nonEmpty(),
        folders=get_metric("numPartitions"),
        files=get_metric("numFiles"),
        rows=get_metric("numOutputRows"),
    )
