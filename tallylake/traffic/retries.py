"""Client retry analysis. Backoff without jitter makes clients retry and fail at the same time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from tallylake.functions.clock import epoch_micros, micros_between
from tallylake.functions.columns import finite_or_null, or_zero
from tallylake.operators.joins import join_on_keys
from tallylake.operators.peaks import sliding_peak
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.operators.running import latest, with_window_columns, total
from tallylake.session import truncate_lineage
from tallylake.sources.tables import read_table
from tallylake.traffic.load import BURST_WINDOW, deduplicate_requests, latency_micros


def summarise_retry_outcomes(
    request_log: DataFrame, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Summarise request counts, call outcomes and the peak retry burst per endpoint."""
    successful_attempt_no = when(col("outcome") == "ok", col("attempt_no"))
    retry_delay_ms = (
        micros_between(F.min("arrived_at"), min_by("arrived_at", successful_attempt_no))
        / 1000
    )
    success_latency_ms = min_by(
        or_zero(finite_or_null("latency_ms")), successful_attempt_no
    )
    aggregates = _request_count_aggregates()
    calls = (
        deduplicate_requests(
            request_log, "label", "arrived_at", "latency_ms", "outcome"
        )
        .groupBy("label", "call_id")
        .agg(
            (retry_delay_ms + success_latency_ms).alias("success_ms"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .drop("call_id")
    )
    report = compute_exact_percentiles(
        truncate_lineage(calls),
        ["label"],
        "success_ms",
        {"p50_ms": 50, "p99_ms": 99},
        gave_up=count_if(col("success_ms").isNull()),
        **{name: F.sum(name) for name in aggregates},
    )
    bursts = sliding_peak(
        _get_retry_attempts(request_log), ["label"], "arrived_at", window
    )
    return join_on_keys(report, bursts, ["label"], "left").select(
        "label",
        *aggregates,
        col("measured").alias("succeeded"),
        "gave_up",
        "p50_ms",
        "p99_ms",
        or_zero("peak").alias("retry_peak"),
    )


def compute_backoff_profile(request_log: DataFrame) -> DataFrame:
    """Profile the delay in ms since the previous attempt ended, per endpoint and attempt number.

    ``spread`` is (p90 - p10) / p50. It is 0 for clients without jitter and about 1.6 for clients
    with full jitter.
    """
    previous_attempts = deduplicate_requests(
        request_log, "arrived_at", "latency_ms", "outcome"
    ).select(
        "call_id",
        (col("attempt_no").cast("bigint") + 1).alias("attempt_no"),
        _attempt_end_micros().alias("earlier_end"),
    )
    retries = _get_retry_attempts(request_log).join(
        previous_attempts, ["call_id", "attempt_no"]
    )
    wait_ms = (epoch_micros("arrived_at") - col("earlier_end")) / 1000
    backoffs = retries.select("label", "attempt_no", wait_ms.alias("wait_ms"))
    percentiles = {"p10_ms": 10, "p50_ms": 50, "p90_ms": 90}
    return (
        compute_exact_percentiles(
            truncate_lineage(backoffs), ["label", "attempt_no"], "wait_ms", percentiles
        )
        .withColumnRenamed("measured", "retries")
        .withColumn("spread", try_divide(col("p90_ms") - col("p10_ms"), col("p50_ms")))
    )


def detect_retry_storms(
    request_log: DataFrame, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Return one row per episode of two or more overlapping or adjacent failing calls.

    A call is failing if any attempt is rejected or times out, and spans its first arrival to its
    last attempt's end. ``start_peak`` is the episode's peak number of call starts in one ``window``.
    A sweep line avoids a self-join: an episode starts whenever the active call count rises to one.
    """
    aggregates = {
        "gave_up": (count_if(col("outcome") == "ok") == 0).cast("int")
    } | _request_count_aggregates()
    boundaries = create_map(
        lit(False), epoch_micros("began_at").cast("double"), lit(True), "end"
    )
    timeline = (
        deduplicate_requests(request_log, "arrived_at", "latency_ms", "outcome")
        .groupBy("call_id")
        .agg(
            F.min("arrived_at").alias("began_at"),
            F.max(_attempt_end_micros()).alias("end"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .filter(col("rejected") + col("timed_out") > 0)
        .select("*", explode(boundaries).alias("is_end", "instant"))
    )
    order_by = ["instant", "is_end", "call_id"]
    delta = when(col("is_end"), -1).otherwise(1)
    starts = with_window_columns(
        truncate_lineage(timeline), [], order_by, open=total(delta)
    ).filter(~col("is_end"))
    episode_start = latest(when(col("open") == 1, col("began_at")))
    calls = truncate_lineage(
        with_window_columns(
            truncate_lineage(starts), [], order_by, started_at=episode_start
        )
    )
    episodes = calls.groupBy("started_at").agg(
        ((F.max("end") - epoch_micros("started_at")) / 1000).alias("settled_ms"),
        count("*").alias("calls"),
        *(F.sum(name).alias(name) for name in aggregates),
    )
    peaks = sliding_peak(calls, ["started_at"], "began_at", window)
    peaks = peaks.select("started_at", col("peak").alias("start_peak"))
    return episodes.filter(col("calls") > 1).join(peaks, "started_at")


def retry_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, abandoned calls, time to success and the peak retry burst per endpoint."""
    return summarise_retry_outcomes(read_table(spark, data_dir, "request_log"))


def retry_backoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed retry backoff and jitter per endpoint."""
    return compute_backoff_profile(read_table(spark, data_dir, "request_log"))


def retry_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry storms with their load and duration."""
    return detect_retry_storms(read_table(spark, data_dir, "request_log"))


def _request_count_aggregates() -> dict[str, Column]:
    return {
        "requests": count("*"),
        "rejected": count_if(col("outcome") == "rejected"),
        "timed_out": count_if(col("outcome") == "timeout"),
    }


def _attempt_end_micros() -> Column:
    """Return the end time in epoch microseconds. Rejected or unmeasured attempts end on arrival."""
    was_served = ~col("outcome").eqNullSafe("rejected")
    return epoch_micros("arrived_at") + or_zero(when(was_served, latency_micros()))


def _get_retry_attempts(request_log: DataFrame) -> DataFrame:
    return deduplicate_requests(
        request_log.filter(col("attempt_no") > 1), "label", "arrived_at"
    )
