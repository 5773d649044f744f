"""Query costs in bytes scanned, which is what query services bill for.

Text files are scanned in full. For Parquet, only the chunks of the referenced columns are read.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    call_function,
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_keys,
    octet_length,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tallylake.defaults import REPORT_DAY
from tallylake.functions.columns import or_zero, sum_where
from tallylake.lake.refine import write_partitioned_by_day
from tallylake.lake.summary import build_summary
from tallylake.session import create_work_folder
from tallylake.sources import schemas
from tallylake.sources.footers import sum_column_bytes, read_footers
from tallylake.sources.tables import read_table

QUERY_COUNTS = (1, 5, 10, 100, 1000)


def compute_projection_costs(
    footers: DataFrame, projections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute files read, bytes scanned and the share of a full scan for each named projection."""
    total_bytes = F.sum(sum_column_bytes(map_keys("column_bytes")))

    def compute_cost(name: str, columns: Sequence[str]) -> Column:
        scanned_bytes = or_zero(
            F.sum(sum_column_bytes(lit(list(columns)).cast("array<string>")))
        )
        return struct(
            lit(name).alias("projection"),
            lit(len(columns)).alias("columns_read"),
            count("*").alias("files_read"),
            scanned_bytes.alias("scanned_bytes"),
            try_divide(scanned_bytes, total_bytes).alias("share_of_all_columns"),
        )

    costs = array(
        *(compute_cost(name, columns) for name, columns in projections.items())
    )
    return footers.agg(costs.alias("costs")).select(inline("costs"))


def measure_summary_costs(
    spark: SparkSession, lake: str, summary: str, day: date
) -> DataFrame:
    """Return one row with the bytes scanned by a direct query, a summary build and a lookup.

    The direct query counts events by name on ``day`` in the lake; the lookup uses the summary.
    """
    lookup_cost = read_footers(spark, summary, col("dt") == day).agg(
        or_zero(F.sum(sum_column_bytes(lit(["name", "events"]))))
    )
    lake_costs = read_footers(spark, lake).agg(
        sum_where(col("dt") == day, sum_column_bytes(lit(["name"]))).alias(
            "direct_bytes"
        ),
        or_zero(F.sum(sum_column_bytes(lit(["name", "amount"])))).alias("build_bytes"),
    )
    return lake_costs.withColumn("lookup_bytes", lookup_cost.scalar())


def break_even(
    costs: DataFrame, query_counts: Sequence[int] = QUERY_COUNTS
) -> DataFrame:
    """Compare cumulative bytes with and without the summary at each query count and at break-even.

    ``break_even_queries`` is null if a lookup saves no bytes, since the summary never pays off.
    """
    direct = col("direct_bytes")
    build = col("build_bytes")
    lookup = col("lookup_bytes")
    queries = col("queries")
    counts = array_append(lit(list(query_counts)).cast("array<bigint>"), col("_even"))
    without_summary = queries * direct
    with_summary = build + queries * lookup
    return (
        costs.withColumn(
            "_even", when(direct > lookup, ceil(build / (direct - lookup)))
        )
        .withColumn("queries", explode(array_distinct(array_compact(counts))))
        .select(
            "queries",
            without_summary.alias("bytes_without_summary"),
            with_summary.alias("bytes_with_summary"),
            (with_summary <= without_summary).alias("paid_off"),
            col("_even").alias("break_even_queries"),
            *costs.columns,
        )
    )


def build_folder_inventory(files: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate ``files`` (``path``, ``size_bytes``) by folder, rolling up to every ancestor."""
    depths = sequence(lit(1), regexp_count("path", lit("/")))
    prefix = concat(
        call_function("substring_index", "path", lit("/"), "depth"), lit("/")
    )
    return (
        files.filter(col("path").contains("/"))
        .withColumn("depth", explode(depths))
        .groupBy(prefix.alias("prefix"))
        .agg(
            count("*").alias("files"),
            *(column.alias(name) for name, column in extra_aggs.items()),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("size_bytes").alias("smallest_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )


def projection_scan_bytes(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare a day's compressed scan size for all columns, three columns and a count by name."""
    lake = f"{create_work_folder(spark, 'projections')}/lake"
    write_partitioned_by_day(
        read_table(spark, data_dir, "lake_events").filter(col("dt") == day), lake
    )
    projections = {
        "all_columns": StructType.fromDDL(schemas.EVENT).names,
        "three_columns": ["name", "user_id", "amount"],
        "count": ["name"],
    }
    return compute_projection_costs(read_footers(spark, lake), projections)


def summary_break_even(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute how many queries it takes to recover the scan cost of building the daily summary."""
    work_dir = create_work_folder(spark, "break-even")
    lake = f"{work_dir}/lake"
    summary = f"{work_dir}/summary"
    # Parquet is columnar, so columns that no query reads do not need to be written.
    write_partitioned_by_day(
        read_table(spark, data_dir, "lake_events").select("name", "amount", "dt"), lake
    )
    build_summary(spark, lake, summary)
    return break_even(measure_summary_costs(spark, lake, summary, day))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, line and byte counts per landing zone folder, to show its scan cost."""
    bytes_with_newline = octet_length("line_text") + 1
    files = (
        read_table(spark, data_dir, "landing_lines")
        .groupBy(col("file_path").alias("path"))
        .agg(count("*").alias("lines"), F.sum(bytes_with_newline).alias("size_bytes"))
    )
    return build_folder_inventory(files, line_count=F.sum("lines"))
