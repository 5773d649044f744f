"""API load metrics: tail latencies and short bursts, which reveal stalls that averages hide."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from tallylake.functions.clock import hour_start
from tallylake.functions.columns import finite_or_null, merge_group
from tallylake.operators.peaks import sliding_peak_with_total
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table

BURST_WINDOW = timedelta(milliseconds=10)

# The KLL sketch is exact up to this many rows. Above that, the rank error is about 0.04%.
SKETCH_SIZE = 8192


def deduplicate_requests(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate attempts, shuffling only the attempt key and the given ``columns``."""
    return df.select("call_id", "attempt_no", *columns).distinct()


def latency_micros() -> Column:
    """Return latency in rounded microseconds as a double, or null if negative or non-finite."""
    return when(finite_or_null("latency_ms") >= 0, F.round(col("latency_ms") * 1000))


def compute_exact_latency_percentiles(request_log: DataFrame) -> DataFrame:
    """Compute exact median and tail latencies per endpoint, without interpolation."""
    requests = deduplicate_requests(request_log, "label", "latency_ms", "outcome")
    return compute_exact_percentiles(
        truncate_lineage(requests.drop("call_id", "attempt_no")),
        ["label"],
        finite_or_null("latency_ms"),
        {"p50": 50, "p95": 95, "p99": 99, "p999": 99.9, "worst": 100},
        requests=count("*"),
        succeeded=count_if(col("outcome") == "ok"),
    )


def estimate_latency_percentiles(request_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per hour and endpoint in one pass, by merging KLL sketches."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    merged_sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(quantiles.values()))
    )
    return (
        request_log.filter(finite_or_null("latency_ms").isNotNull())
        .groupBy(hour_start("arrived_at").alias("hour_start"), "label", merge_group())
        .agg(
            count("*").alias("measured"),
            kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("sketch"),
            F.max("latency_ms").alias("worst"),
        )
        .groupBy("hour_start", "label")
        .agg(
            F.sum("measured").alias("measured"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("worst").alias("worst"),
        )
    )


def find_arrival_peaks(
    request_log: DataFrame, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Find the sliding ``window`` with the most arrivals, per endpoint and server-wide."""
    requests = deduplicate_requests(request_log, "label", "arrived_at")
    scope = when(col("is_total"), "all").otherwise("label").alias("scope")
    return sliding_peak_with_total(requests, "label", "arrived_at", window).select(
        scope, "label", col("arrivals").alias("requests"), "peak", "peak_start"
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact median and tail latencies per endpoint."""
    return compute_exact_latency_percentiles(read_table(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate hourly median and tail latencies per endpoint, for dashboards."""
    return estimate_latency_percentiles(read_table(spark, data_dir, "request_log"))


def peak_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak request count in any 10 ms window, per endpoint and server-wide."""
    return find_arrival_peaks(read_table(spark, data_dir, "request_log"))
