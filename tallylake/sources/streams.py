"""Streaming readers for file sources and Kafka topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.session import configure
from tallylake.sources import store, topics
from tallylake.sources.files import (
    JSON_LINES,
    PARQUET,
    is_json_lines,
    with_utc_timestamps,
    to_zoned_schema,
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limits for a stream.

    If ``every`` is unset, the stream processes all available input and stops. Otherwise it keeps
    running and triggers a micro-batch at that interval. Limit batch size with either ``max_files``
    or ``max_bytes``, or with ``max_messages`` for a topic. A batch is read only after the previous
    one is committed. Files are processed in arrival order.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None
    max_messages: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()
LIVE_TRIGGER = TriggerConfig(every="10 seconds")


def read_stream(
    spark: SparkSession, location: str, schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream rows from Parquet, JSON Lines or a Kafka topic. A malformed record fails the read."""
    if topics.is_topic(location):
        return topics.stream_topic(spark, location, schema, trigger.max_messages)
    if is_json_lines(location):
        json_df = stream_files(
            spark,
            location,
            to_zoned_schema(schema),
            trigger,
            JSON_LINES,
            mode="FAILFAST",
        )
        return with_utc_timestamps(json_df)
    return stream_files(spark, location, schema, trigger, PARQUET)


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str | StructType,
    trigger: TriggerConfig,
    file_format: str,
    **options: str,
) -> DataFrame:
    """Stream files from ``location``, which may be a folder or a single file."""
    if store.is_file(spark, location):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        location = f"{location[:-1]}[{location[-1]}]"
    rate_limits = {
        "maxFilesPerTrigger": trigger.max_files,
        "maxBytesPerTrigger": trigger.max_bytes,
    }
    options |= {name: str(limit) for name, limit in rate_limits.items() if limit}
    return configure(spark).readStream.load(location, file_format, schema, **options)
