"""Read file metadata: sizes from directory listings and column details from Parquet footers.

Collecting metadata does not scan row data. Footers are read on the executors.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    lit,
    map_filter,
    map_values,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.columns import ColumnOrName
from tallylake.sources.lakes import DAY_PARTITION_KEYS

FOOTERS_SCHEMA = """
    path string, dt date, size_bytes bigint, row_count bigint,
    column_types map<string, string>, column_bytes map<string, bigint>
"""


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the data files under ``location`` with their URI, day partition (if any) and size."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup="true")
    path = col("_metadata.file_path")
    partition_pattern = f".*/(?:{'|'.join(DAY_PARTITION_KEYS)})=([^/]+)/"
    return files_df.select(
        path.alias("path"),
        regexp_extract(path, partition_pattern, 1).try_cast("date").alias("dt"),
        col("length").alias("size_bytes"),
    )


def read_footers(
    spark: SparkSession, location: str, predicate: Column | None = None
) -> DataFrame:
    """Extend ``list_files`` with each file's row count, column types and compressed column sizes.

    ``predicate`` filters the listing first, so excluded files are never opened.
    """
    schema = StructType.fromDDL(FOOTERS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def add_footer_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [file | _read_footer(file["path"]) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files_df = list_files(spark, location)
    return (files_df if predicate is None else files_df.where(predicate)).mapInArrow(
        add_footer_metadata, schema
    )


def read_listed_files(files_df: DataFrame, schema: str) -> DataFrame:
    """Read the ``schema`` columns from the listed Parquet files and append each file's ``dt``."""
    output_schema = StructType.fromDDL(f"{schema}, dt date")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for data_batch in ds.dataset(
                _to_arrow_uri(file["path"]), arrow_schema
            ).to_batches():
                yield data_batch.append_column(
                    "dt", pa.repeat(file["dt"], len(data_batch))
                )

    return files_df.mapInArrow(read_batches, output_schema)


def sum_column_bytes(column_names: ColumnOrName) -> Column:
    """Sum a footer row's compressed bytes for the columns in the ``column_names`` array.

    Partition columns are not stored in the files, so they contribute zero bytes.
    """
    selected_sizes = map_filter(
        "column_bytes", lambda name, _: array_contains(column_names, name)
    )
    return aggregate(
        map_values(selected_sizes), lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def _to_arrow_uri(uri: str) -> str:
    """Convert Hadoop's ``s3a`` URI scheme to the ``s3`` scheme that Arrow expects."""
    return re.sub("^s3a:", "s3:", uri)


def _read_footer(uri: str) -> dict:
    footer = pq.read_metadata(_to_arrow_uri(uri))
    types = {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in footer.schema.to_arrow_schema()
    }
    sizes = dict.fromkeys(types, 0)
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        for chunk in map(row_group.column, range(row_group.num_columns)):
            column_path = chunk.path_in_schema
            sizes[
                column_path if column_path in sizes else column_path.split(".")[0]
            ] += chunk.total_compressed_size
    return {"row_count": footer.num_rows, "column_types": types, "column_bytes": sizes}
