"""Metrics on requests that producers retried after receiving no response.

Producers use at-least-once delivery. The frequency and delay of their retries show how much
duplication the archive contains, and how long streaming deduplication must keep an id in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json, unhex

from tallylake.functions.clock import micros_between
from tallylake.ingest.landing import entry_count
from tallylake.sources.tables import read_table


def count_resends(requests: DataFrame) -> DataFrame:
    """Count distinct ``batches`` and their resends per route and UTC date first received.

    A batch is a sender's non-empty list of entries. Only its hash is shuffled.
    """
    batch_hash = unhex(sha2(to_json(struct("device_id", "event_texts")), 256))
    return (
        requests.filter(entry_count() > 0)
        .groupBy("route", batch_hash, entry_count().alias("entries"))
        .agg(
            (count("*") - 1).alias("resends"),
            F.min("received_at").cast("date").alias("dt"),
            micros_between(F.min("received_at"), F.max("received_at")).alias("span_us"),
        )
        .groupBy("route", "dt")
        .agg(
            count("*").alias("batches"),
            F.sum("resends").alias("resends"),
            F.sum(col("resends") * col("entries")).alias("resent_entries"),
            F.max("span_us").alias("latest_resend_us"),
        )
    )


def resent_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of whole-request retries for each route."""
    return count_resends(read_table(spark, data_dir, "ingest_requests"))
