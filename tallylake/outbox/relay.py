"""Publish outbox rows to a topic and consume a message log with replay-safe writes.

Delivery is at-least-once for both producer and consumer, so each deduplicates by outbox id.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from tallylake.operators.picks import first_per_key
from tallylake.outbox.progress import is_delivery
from tallylake.session import create_work_folder
from tallylake.sources import schemas, store, topics
from tallylake.sources.commits import BatchId
from tallylake.sources.stored import StoredTable, default_bucket_count
from tallylake.sources.streams import CATCH_UP_TRIGGER, TriggerConfig, read_stream
from tallylake.sources.tables import table_path
from tallylake.streaming.runner import Counts, StreamRun, run_batches

MESSAGES_SCHEMA = "outbox_id bigint, message_key string, message_value string"
RECEIPTS_SCHEMA = """
    outbox_id bigint, record_seq bigint, delivered_at timestamp_ntz, times_read bigint, pass_no int
"""


class ConsumeResult(NamedTuple):
    """The pass number, messages read by one call, and unique ids received since the last rewind."""

    number: int
    messages_read: int
    unique_ids: int


def topic_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, MESSAGES_SCHEMA, key=["outbox_id"])


def receipts_table(spark: SparkSession, consumer: str) -> StoredTable:
    location = f"{consumer}/receipts"
    return StoredTable(
        spark,
        location,
        RECEIPTS_SCHEMA,
        key=["outbox_id"],
        buckets=default_bucket_count(spark),
    )


def to_messages(outbox: DataFrame) -> DataFrame:
    """Build messages keyed by order id, so an order's events go to the same topic partition."""
    key = col("aggregate_id").cast("string")
    value = to_json(struct(key.alias("code"), col("outbox_id").alias("outboxId")))
    return outbox.select(
        "outbox_id", key.alias("message_key"), value.alias("message_value")
    )


def run_relay(
    spark: SparkSession,
    source: str,
    topic: str,
    state: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamRun:
    """Publish each inserted outbox row once. Each micro-batch reports a ``published`` count.

    ``topic`` is a stored table or a Kafka topic. With Kafka, a batch is resent if the relay stops
    while sending it, and the table of published messages is stored under ``state``.
    """
    is_kafka = topics.is_topic(topic)
    messages = topic_table(spark, f"{state}/published" if is_kafka else topic)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        published_count = messages.insert_missing(
            to_messages(batch_df.distinct()), batch_id
        )
        if is_kafka:
            topics.publish(
                messages.last_written().toDF("outbox_id", "key", "value"), topic
            )
        return {"published": published_count}

    inserts = read_stream(spark, source, schemas.EVENT_OUTBOX, pace)
    return run_batches(
        inserts.select("outbox_id", "aggregate_id"), process_batch, state, pace
    )


def consume(
    spark: SparkSession, log: str, consumer: str, max_files: int | None = None
) -> ConsumeResult:
    """Read the log from the checkpointed offset to its end, keeping each id's earliest receipt."""
    receipts = receipts_table(spark, consumer)
    pass_no = _count_rewinds(spark, consumer) + 1

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> Counts:
        incoming = batch_df.filter("is_receipt").withColumn("copies", lit(1))
        existing = receipts.lookup(incoming).withColumnRenamed("times_read", "copies")
        columns = ["outbox_id", "record_seq", "delivered_at", "copies"]
        combined = incoming.select(columns).unionByName(existing.select(columns))
        merged = first_per_key(
            combined, ["outbox_id"], ["record_seq"], times_read=F.sum("copies")
        )
        receipts.upsert(merged.withColumn("pass_no", lit(pass_no)), batch_id)
        return {"messages": batch_df.count()}

    pace = TriggerConfig(max_files=max_files)
    stream = read_stream(spark, log, schemas.DELIVERY_LOG, pace).select(
        "outbox_id",
        "record_seq",
        col("logged_at").alias("delivered_at"),
        is_delivery().alias("is_receipt"),
    )
    run = run_batches(stream, process_batch, f"{consumer}/pass-{pass_no}", pace)
    unique_ids = receipts.read().filter(col("pass_no") == pass_no).count()
    return ConsumeResult(pass_no, run.total("messages"), unique_ids)


def rewind(spark: SparkSession, consumer: str) -> None:
    """Reset the consumer's offset to the start of the log, preserving its receipts."""
    store.create_if_absent(
        spark, f"{consumer}/rewinds/{_count_rewinds(spark, consumer) + 1}", ""
    )


def outbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every outbox row as a keyed JSON message and return the topic's contents."""
    work_dir = create_work_folder(spark, "relay")
    run_relay(
        spark,
        table_path(data_dir, "event_outbox"),
        f"{work_dir}/topic",
        f"{work_dir}/state",
    )
    return topic_table(spark, f"{work_dir}/topic").read()


def delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the delivery log, replay it from the start and return the deduplicated receipts."""
    log = table_path(data_dir, "delivery_log")
    consumer = create_work_folder(spark, "consumer")
    consume(spark, log, consumer)
    rewind(spark, consumer)
    consume(spark, log, consumer)
    return receipts_table(spark, consumer).read().drop("pass_no")


def _count_rewinds(spark: SparkSession, consumer: str) -> int:
    return store.count_data_files(spark, f"{consumer}/rewinds")
