"""Server concurrency over time and its effect on request latency.

A request is in flight during the half-open interval [arrival, arrival + latency). To avoid a
self-join, starts and ends are placed on one timeline and processed with a running aggregate.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallylake.functions.clock import epoch_micros, timestamp_lit
from tallylake.functions.columns import finite_or_null, or_false
from tallylake.operators.occupancy import occupancy_by_minute
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.operators.running import running_max, with_window_columns
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table
from tallylake.traffic.load import deduplicate_requests, latency_micros

HEAVY_ENDPOINTS = ("report.export",)


def compute_load_by_minute(request_log: DataFrame) -> DataFrame:
    """Compute the request count, peak concurrency and busy time for each non-idle minute.

    A request adds to ``busy_us`` in every minute it spans, and also to ``wasted_us`` if its client
    timed out. ``unmeasured`` counts requests whose latency is missing, negative or would overflow
    the timestamp range; they add no busy time.
    """
    start = epoch_micros("arrived_at")
    latency = latency_micros()
    end = when(
        start + latency < epoch_micros(timestamp_lit(datetime.max)),
        start + latency.cast("long"),
    )
    intervals = deduplicate_requests(
        request_log, "arrived_at", "latency_ms", "outcome"
    ).withColumns(
        {"start": start, "end": end, "is_wasted": col("outcome") == "timeout"}
    )
    column_renames = {"started": "requests", "peak": "peak_in_flight"}
    return occupancy_by_minute(intervals, []).withColumnsRenamed(column_renames)


def compute_latency_by_contention(
    request_log: DataFrame, heavy_endpoints: Sequence[str] = HEAVY_ENDPOINTS
) -> DataFrame:
    """Compute light endpoints' latencies, by whether a heavy request was in flight on arrival.

    Rejected requests are excluded because they return immediately and would make an overloaded
    server look fast.
    """
    served = request_log.filter(~col("outcome").eqNullSafe("rejected"))
    is_light = ~or_false(col("label").isin(list(heavy_endpoints)))
    heavy_end = when(~col("is_light"), col("start") + latency_micros())
    requests = deduplicate_requests(
        served, "label", "arrived_at", "latency_ms"
    ).withColumns({"start": epoch_micros("arrived_at"), "is_light": is_light})
    order_by = ["start", "is_light", "call_id", "attempt_no"]
    light_requests = (
        with_window_columns(
            truncate_lineage(requests), [], order_by, heavy_until=running_max(heavy_end)
        )
        .filter("is_light")
        .withColumn("shared", or_false(col("heavy_until") > col("start")))
        .select("label", "shared", "latency_ms")
    )
    percentiles = {"p50": 50, "p95": 95, "worst": 100}
    return compute_exact_percentiles(
        truncate_lineage(light_requests),
        ["label", "shared"],
        finite_or_null("latency_ms"),
        percentiles,
    )


def server_load_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report server load per minute, including time wasted on timed-out requests."""
    return compute_load_by_minute(read_table(spark, data_dir, "request_log"))


def latency_under_contention(
    spark: SparkSession, data_dir: str, heavy_endpoints: Sequence[str] = HEAVY_ENDPOINTS
) -> DataFrame:
    """Report endpoint latency with and without heavy requests, to decide whether to isolate them."""
    return compute_latency_by_contention(
        read_table(spark, data_dir, "request_log"), heavy_endpoints
    )
