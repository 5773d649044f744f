"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources import databases, schemas
from tallylake.sources.files import JSON_LINES, is_json_lines, read_files


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_source(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a table from Parquet, JSON Lines or a database. A malformed line fails the read."""
    if databases.is_database(location):
        return databases.read_database(spark, location, schema)
    if is_json_lines(location):
        return read_files(spark, location, schema, JSON_LINES, mode="FAILFAST")
    return read_files(spark, location, schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. for rules or metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
