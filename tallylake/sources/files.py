"""Read and write directories of Parquet or JSON Lines files. Writes never delete files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tallylake.functions.clock import ISO_UTC_FORMAT
from tallylake.functions.columns import ColumnOrName
from tallylake.session import configure
from tallylake.sources import store

PARQUET = "parquet"
JSON_LINES = "json"
TEXT = "text"

# JSON Lines timestamps are written as ISO 8601 UTC strings.
_WRITE_OPTIONS = {JSON_LINES: {"timestampNTZFormat": ISO_UTC_FORMAT}}


def is_json_lines(location: str) -> bool:
    """Whether ``location`` names a ``.jsonl`` file, or a pattern such as ``feed/*.jsonl``."""
    return location.endswith(".jsonl")


def read_files(
    spark: SparkSession,
    locations: str | list[str],
    schema: str,
    file_format: str = PARQUET,
    **options: str,
) -> DataFrame:
    """Read files using ``schema``, matching columns by name. Missing columns are null."""
    reader = configure(spark).read.format(file_format).options(**options)
    if file_format == JSON_LINES:
        return with_utc_timestamps(
            reader.load(locations, schema=to_zoned_schema(schema))
        )
    return reader.load(locations, schema=schema)


def to_zoned_schema(schema: str) -> StructType:
    """Make timestamp fields timezone-aware so JSON parsing accepts any precision and UTC offset."""
    return StructType(
        [
            (
                StructField(f.name, TimestampType())
                if f.dataType == TimestampNTZType()
                else f
            )
            for f in StructType.fromDDL(schema)
        ]
    )


def with_utc_timestamps(rows: DataFrame) -> DataFrame:
    """Cast timestamps parsed with ``to_zoned_schema`` back to the declared ``timestamp_ntz``."""
    timestamp_columns = (name for name, dtype in rows.dtypes if dtype == "timestamp")
    return rows.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_columns}
    )


def write_files(
    rows: DataFrame,
    location: str,
    file_format: str = PARQUET,
    folders: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    spread_by: Sequence[ColumnOrName] | None = None,
    **options: str | int,
) -> int:
    """Write ``rows`` to a new ``location`` and return the row count.

    ``folders`` lists the partition columns. Partitioned Parquet is retained and queried, so it is
    rebalanced first: small partitions get one file and large ones are split across tasks. Text
    formats hold intermediate raw data and are written without a shuffle.

    ``sort_by`` sorts rows within each file to enable data skipping on those columns.
    ``spread_by`` overrides the rebalance keys, which default to the partition columns.
    """
    spread_by = folders if spread_by is None else spread_by
    if spread_by and file_format == PARQUET:
        keyed_df = rows.withColumn("_spread", struct(*spread_by))
        rows = keyed_df.hint("rebalance", "_spread").drop("_spread")
    if sort_by:
        rows = rows.sortWithinPartitions(*folders, *sort_by)
    observation = Observation()
    options = {**_WRITE_OPTIONS.get(file_format, {}), **options}
    writer = rows.observe(observation, count("*").alias("rows")).write
    writer.save(location, file_format, partitionBy=list(folders) or None, **options)
    return observation.get["rows"]


def replace_files(
    rows: DataFrame,
    location: str,
    file_format: str = PARQUET,
    folders: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    **options: str | int,
) -> int:
    """Write ``rows`` with ``write_files``, replacing any existing output at ``location``.

    The previous output stays readable until the write completes. It is then moved to a sibling
    ``_replaced`` directory, which readers ignore. The owner is responsible for cleaning it up.
    """
    spark = rows.sparkSession
    if not store.exists(spark, location):
        return write_files(rows, location, file_format, folders, sort_by, **options)
    parent, name = store.qualified(spark, location).rsplit("/", 1)
    swap_dir = f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"
    row_count = write_files(
        rows, f"{swap_dir}/new", file_format, folders, sort_by, **options
    )
    store.move(spark, location, f"{swap_dir}/old")
    store.move(spark, f"{swap_dir}/new", location)
    return row_count


def append_files_idempotently(
    rows: DataFrame,
    location: str,
    batch_name: str,
    file_format: str,
    folders: Sequence[str],
) -> bool:
    """Append ``rows`` to ``location``, in a ``batch_name`` subdirectory of each partition.

    The batch is fully staged, then moved into place. A retry with the same name skips the write
    and only completes pending moves. Return whether this call wrote the data.
    """
    spark = rows.sparkSession
    staging_dir = f"{location}/_staged/{batch_name}"
    is_first_write = not store.exists(spark, staging_dir)
    if is_first_write:
        attempt_dir = f"{staging_dir}.{uuid.uuid4().hex}"
        write_files(rows, attempt_dir, file_format, folders)
        store.move(spark, attempt_dir, staging_dir)
    for partition in store.matches(
        spark, staging_dir, "/".join(f"{column}=*" for column in folders)
    ):
        store.move(
            spark, f"{staging_dir}/{partition}", f"{location}/{partition}/{batch_name}"
        )
    return is_first_write


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if the source and output paths are equal or one contains the other."""
    source_uri, output_uri = (
        store.qualified(spark, path).rstrip("/") + "/" for path in (source, output)
    )
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise ValueError(f"the output {output} overlaps its source {source}")
