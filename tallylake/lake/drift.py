"""Detect schema drift in the lake and read data whose schema has changed.

Spark silently reads a renamed column as null and fails on a column whose type has changed. Both
cases are visible in the Parquet footers, which are checked before any rows are read.
"""

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    struct,
)
from pyspark.sql.types import StructType

from tallylake.functions.columns import first_matching_condition
from tallylake.session import truncate_lineage
from tallylake.sources.files import read_files
from tallylake.sources.footers import read_footers, read_listed_files
from tallylake.sources.lakes import detect_day_partition_key
from tallylake.sources.tables import literal_table

_READER_RESULT_SCHEMA = (
    "reader string, ok boolean, rows_read bigint, with_value bigint, avg_value bigint"
)


class SchemaDriftError(ValueError):
    """Raised when files are missing an expected column or store it with a different type."""


def find_drift(spark: SparkSession, lake: str, schema: str) -> DataFrame:
    """Report missing, unexpected and retyped columns per day, with affected row counts."""
    column_types = _parse_column_types(schema)
    expected = map_from_arrays(
        lit(list(column_types)), lit(list(column_types.values()))
    )
    column_names = array_union(map_keys(expected), map_keys("column_types"))
    column_name = col("column_name")
    expected_type = expected[column_name]
    found_type = col("column_types")[column_name]
    issue = first_matching_condition(
        {
            "missing": found_type.isNull(),
            "unexpected": expected_type.isNull(),
            "retyped": expected_type != found_type,
        }
    )
    return (
        read_footers(spark, lake)
        .withColumn("column_name", explode(column_names))
        .filter(issue.isNotNull())
        .groupBy(
            "dt",
            "column_name",
            issue.alias("issue"),
            expected_type.alias("expected_type"),
            found_type.alias("found_type"),
        )
        .agg(F.sum("row_count").alias("rows_affected"))
    )


def read_by_name(spark: SparkSession, lake: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns and ``dt``, returning null for columns missing from a file."""
    day_key = detect_day_partition_key(spark, lake)
    return read_files(spark, lake, f"{schema}, {day_key} date").withColumnRenamed(
        day_key, "dt"
    )


def read_strictly(spark: SparkSession, lake: str, schema: str) -> DataFrame:
    """Read like ``read_by_name``, but raise ``SchemaDriftError`` on missing or retyped columns."""
    drift_df = find_drift(spark, lake, schema).filter(col("issue") != "unexpected")
    if drift := drift_df.orderBy("dt", "column_name").first():
        raise SchemaDriftError(
            f"{drift.column_name} is {drift.issue} in {lake} on {drift.dt}"
        )
    return read_by_name(spark, lake, schema)


def read_with_aliases(
    spark: SparkSession, lake: str, schema: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Read like ``read_by_name``, coalescing each column with the aliases that map to it."""
    column_types = _parse_column_types(schema)
    read_types = column_types | {
        alias: column_types[name] for alias, name in aliases.items()
    }
    return read_by_name(spark, lake, _to_ddl(read_types)).select(
        *(
            coalesce(
                name, *(alias for alias in aliases if aliases[alias] == name)
            ).alias(name)
            for name in column_types
        ),
        "dt",
    )


def read_with_casts(spark: SparkSession, lake: str, schema: str) -> DataFrame:
    """Read each file with its stored column types, then cast to ``schema``.

    ``stored_types`` records each row's original types. A value that cannot be cast fails the read.
    Partitions with mixed types are read file by file, without collecting the file list.
    """
    target_types = _parse_column_types(schema)
    day_key = detect_day_partition_key(spark, lake)
    file_types = (
        coalesce(col("column_types")[name], lit(dtype))
        for name, dtype in target_types.items()
    )
    footers_df = read_footers(spark, lake).withColumn("kinds", array(*file_types))
    files_df = truncate_lineage(footers_df.select("path", "dt", "kinds"))
    # Collect only one row per day and combination of column types.
    day_schemas = sorted(files_df.select("kinds", "dt").distinct().collect())
    schema_counts = Counter(day for _, day in day_schemas)

    def cast_to_schema(df: DataFrame, stored_types: Mapping[str, str]) -> DataFrame:
        types_struct = struct(
            *(lit(dtype).alias(name) for name, dtype in stored_types.items())
        )
        cast_columns = (col(name).cast(dtype) for name, dtype in target_types.items())
        return df.select(*cast_columns, "dt", types_struct.alias("stored_types"))

    dfs = [cast_to_schema(literal_table(spark, [], f"{schema}, dt date"), target_types)]
    for file_types, rows in groupby(day_schemas, itemgetter("kinds")):
        stored_types, days = dict(zip(target_types, file_types, strict=True)), [
            row.dt for row in rows
        ]
        if partition_paths := [
            f"{lake}/{day_key}={day}" for day in days if schema_counts[day] == 1
        ]:
            uniform_df = read_files(
                spark,
                partition_paths,
                f"{_to_ddl(stored_types)}, {day_key} date",
                basePath=lake,
            )
            dfs.append(
                cast_to_schema(
                    uniform_df.withColumnRenamed(day_key, "dt"), stored_types
                )
            )
        if mixed_days := [day for day in days if schema_counts[day] > 1]:
            matching_files_df = files_df.filter(
                col("dt").isin(mixed_days) & (col("kinds") == lit(file_types))
            )
            dfs.append(
                cast_to_schema(
                    read_listed_files(matching_files_df, _to_ddl(stored_types)),
                    stored_types,
                )
            )
    return reduce(DataFrame.unionByName, dfs)


def compare_readers(
    spark: SparkSession, lake: str, column: str, alias: str
) -> DataFrame:
    """Compare the strict, by-name and aliased readers on a renamed integer column."""
    schema = f"{column} bigint"

    def summarise_read(reader: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(reader).alias("reader"),
            lit(True).alias("ok"),
            count("*").alias("rows_read"),
            count(column).alias("with_value"),
            F.round(avg(col(column).cast("decimal(30,10)")))
            .cast("bigint")
            .alias("avg_value"),
        )

    try:
        strict_df = summarise_read("strict", read_strictly(spark, lake, schema))
    except SchemaDriftError:
        strict_df = literal_table(
            spark, [("strict", False, None, None, None)], _READER_RESULT_SCHEMA
        )
    by_name_df = summarise_read("by_name", read_by_name(spark, lake, schema))
    aliased_df = summarise_read(
        "aliased", read_with_aliases(spark, lake, schema, {alias: column})
    )
    return strict_df.unionByName(by_name_df).unionByName(aliased_df)


def totals_across_types(spark: SparkSession, lake: str, column: str) -> DataFrame:
    """Return an integer column's row count, non-null count and sum per day and stored type."""
    return (
        read_with_casts(spark, lake, f"{column} bigint")
        .groupBy("dt", col("stored_types")[column].alias("stored_type"))
        .agg(
            count("*").alias("rows_read"),
            count(column).alias("with_value"),
            F.sum(column).alias("total"),
        )
    )


def _parse_column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
