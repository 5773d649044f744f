"""Read and write Kafka topics with JSON object values, addressed by broker list and topic name.

    kafka://broker-1:9092,broker-2:9092/order-changes

Requires the Spark Kafka connector. Any ``spark.tallylake.kafka.<option>`` setting is passed through
to the Kafka client.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tallylake.session import configure, get_settings_with_prefix
from tallylake.sources.files import with_utc_timestamps, to_zoned_schema


def is_topic(location: str) -> bool:
    return location.startswith("kafka://")


def topic_options(spark: SparkSession, location: str, role: str) -> dict[str, str]:
    """Build the Kafka connector options, using ``role`` as the option key for the topic name."""
    match = re.fullmatch(r"kafka://([^/]+)/([\w.-]+)", location)
    if not match:
        raise ValueError(f"expected kafka://<brokers>/<topic>, not {location}")
    client_config = get_settings_with_prefix(spark, "spark.tallylake.kafka.") | {
        "bootstrap.servers": match[1]
    }
    return {f"kafka.{name}": value for name, value in client_config.items()} | {
        role: match[2]
    }


def stream_topic(
    spark: SparkSession, location: str, schema: str, max_messages: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest offsets, or resume from the checkpointed offsets."""
    options = topic_options(spark, location, "subscribe") | {
        "startingOffsets": "earliest"
    }
    if max_messages:
        options["maxOffsetsPerTrigger"] = str(max_messages)
    return decode(
        configure(spark).readStream.format("kafka").options(**options).load(), schema
    )


def decode(messages: DataFrame, schema: str) -> DataFrame:
    """Parse each non-null JSON ``value`` into a row. A mismatch with ``schema`` fails the read."""
    parsed = from_json(
        col("value").cast("string"), to_zoned_schema(schema), {"mode": "FAILFAST"}
    )
    return with_utc_timestamps(
        messages.dropna(subset="value").select(parsed.alias("row")).select("row.*")
    )


def publish(messages: DataFrame, location: str) -> None:
    """Write the ``key`` and ``value`` columns to a topic with at-least-once delivery."""
    options = topic_options(messages.sparkSession, location, "topic")
    messages.select("key", "value").write.format("kafka").options(**options).save()
