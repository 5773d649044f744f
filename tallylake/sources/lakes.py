"""Read an event lake with any supported day partition key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error

from tallylake.sources import databases, schemas, store
from tallylake.sources.tables import read_source

# Day partition keys: ``dt`` is assigned at ingestion and ``dt_kst`` is used for refined data.
DAY_PARTITION_KEYS = ("dt", "dt_kst")


class MissingDayPartitionError(ValueError):
    """The lake contains data but is not partitioned by day."""


def detect_day_partition_key(spark: SparkSession, location: str) -> str:
    """Return the lake's day partition key, defaulting to ``dt`` for an empty lake."""
    names = [
        name for name in store.list_child_names(spark, location) if name[0] not in "._"
    ]
    for key in DAY_PARTITION_KEYS:
        if all(name.startswith(f"{key}=") for name in names):
            return key
    raise MissingDayPartitionError(
        f"{location} has no day key: its folders must all be one of {DAY_PARTITION_KEYS}"
    )


def read_lake(spark: SparkSession, location: str) -> DataFrame:
    """Read events with ``dt`` taken from the day partition, falling back to a ``dt`` data column.

    The read fails if an event has neither, so that no event is reported under a null day.
    """
    try:
        key = (
            "dt"
            if databases.is_database(location)
            else detect_day_partition_key(spark, location)
        )
    except MissingDayPartitionError:
        key = "dt"
    events = read_source(spark, location, f"{schemas.EVENT}, {key} date")
    day_col = coalesce(
        key, raise_error(f"{location} has no day key: an event lacks {key}")
    )
    return events.select(*events.drop(key).columns, day_col.alias("dt"))
