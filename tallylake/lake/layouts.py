"""Benchmark the storage and query cost of the same events in different layouts."""

import time
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tallylake.defaults import CHECKOUT_VIEW, REPORT_DAY
from tallylake.functions.clock import business_day, on_business_day
from tallylake.functions.columns import or_zero, sum_where
from tallylake.plans.scans import get_scan_metrics
from tallylake.session import run_concurrently, temporary_settings, create_work_folder
from tallylake.sources import schemas
from tallylake.sources.files import JSON_LINES, PARQUET, read_files, replace_files
from tallylake.sources.footers import sum_column_bytes, list_files, read_footers
from tallylake.sources.tables import literal_table, read_table

# One file a day, one an hour, and one every six minutes.
CHUNK_COUNTS = (1, 24, 240)

# Approximate rows per file for the same three flush intervals, at 50,000 events a day.
FILE_SIZES = (50_000, 2_000, 200)

# Uncompressed JSON lines repeat every field name and take about ten times the space of Parquet.
JSON_CODEC = "gzip"

# Gzip files are not splittable, so limit the number of rows per file.
_JSON_OPTIONS = {"maxRecordsPerFile": 250_000, "zlib.compress.level": "BEST_SPEED"}

# Keep one writer open per day partition to avoid sorting by day, which would spill.
# A task falls back to sorting its remaining rows only when it reaches this many partitions.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_TIMINGS_SCHEMA = """
    layout string, run_no int, checkout_views bigint, elapsed_ms double, best_ms double,
    files_stored bigint, files_read bigint
"""


class Layout(NamedTuple):
    file_format: str
    dated: bool

    @property
    def name(self) -> str:
        return f"{self.file_format}_{'dated' if self.dated else 'flat'}"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        schema = schemas.LAKE_EVENTS if self.dated else schemas.EVENT
        return read_files(spark, location, schema, self.file_format)

    def on_day(self, day: date) -> Column:
        return col("dt") == day if self.dated else on_business_day("received_at", day)


LAYOUTS = tuple(
    Layout(fmt, dated) for fmt in (JSON_LINES, PARQUET) for dated in (False, True)
)


def write_layout(
    events: DataFrame, location: str, layout: Layout, json_codec: str = JSON_CODEC
) -> DataFrame:
    """Overwrite ``location`` with ``events`` in ``layout`` and read the result back.

    A dated layout is partitioned by the business day of ``received_at``. JSON lines are compressed
    with ``json_codec``; ``"none"`` disables compression.
    """
    partition_columns = {"dt": business_day("received_at")} if layout.dated else {}
    is_json = layout.file_format == JSON_LINES
    options = {**_JSON_OPTIONS, "compression": json_codec} if is_json else {}
    output_df = events.drop("dt").withColumns(partition_columns)
    replace_files(
        output_df, location, layout.file_format, [*partition_columns], **options
    )
    return layout.read(events.sparkSession, location)


def write_layouts(
    events: DataFrame, root: str, json_codec: str = JSON_CODEC
) -> dict[Layout, DataFrame]:
    """Write all layouts concurrently, each to a directory named after it under ``root``."""
    spark = events.sparkSession

    def write(layout: Layout) -> DataFrame:
        return write_layout(events, f"{root}/{layout.name}", layout, json_codec)

    with temporary_settings(spark, _WRITE_SETTINGS):
        return dict(zip(LAYOUTS, run_concurrently(spark, write, LAYOUTS), strict=True))


def compare_layouts(
    events: DataFrame, root: str, day: date, json_codec: str = JSON_CODEC
) -> DataFrame:
    """Write ``events`` in every layout under ``root`` and query each for a day's checkout views.

    Stored and scanned bytes are on-disk sizes, measured after compression for both formats.
    """
    spark = events.sparkSession
    layout_dfs = write_layouts(events, root, json_codec)

    def measure(layout: Layout) -> DataFrame:
        location = f"{root}/{layout.name}"
        counts_df = layout_dfs[layout].agg(
            lit(layout.name).alias("layout"),
            count("*").alias("total_rows"),
            count_if(layout.on_day(day) & _is_checkout_view()).alias("checkout_views"),
        )
        return _combine_single_rows(
            counts_df, _measure_day_bytes(spark, location, layout, day)
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, measure, LAYOUTS))


def compare_file_counts(
    events: DataFrame, root: str, file_counts: Sequence[int] = CHUNK_COUNTS
) -> DataFrame:
    """Write ``events`` under ``root`` once per file count and measure each copy.

    Each file is written by a single task, so this only suits small daily volumes. Use
    ``compare_file_sizes`` for data of any size.
    """
    spark = events.sparkSession

    def measure(num_files: int) -> DataFrame:
        location = f"{root}/in-{num_files}-files"
        replace_files(events.repartition(num_files), location)
        return _measure_copy(spark, location, lit(num_files).alias("chunks"))

    return reduce(DataFrame.unionByName, run_concurrently(spark, measure, file_counts))


def compare_file_sizes(
    events: DataFrame, root: str, row_limits: Sequence[int] = FILE_SIZES
) -> DataFrame:
    """Write ``events`` under ``root`` once per rows-per-file limit and measure each copy.

    Each task splits its own rows into files, so there is no shuffle and the file count scales
    with the data.
    """
    spark = events.sparkSession

    def measure(rows_per_file: int) -> DataFrame:
        location = f"{root}/{rows_per_file}-rows-each"
        replace_files(events, location, maxRecordsPerFile=rows_per_file)
        return _measure_copy(spark, location, lit(rows_per_file).alias("rows_per_file"))

    return reduce(DataFrame.unionByName, run_concurrently(spark, measure, row_limits))


def time_layouts(
    events: DataFrame,
    root: str,
    day: date,
    num_runs: int = 3,
    json_codec: str = JSON_CODEC,
) -> DataFrame:
    """Write ``events`` in every layout, then time a count of one day's checkout views on each.

    Runs are sequential and each reopens the files, so timings include file listing.
    """
    spark, rows = events.sparkSession, []

    def count_files(layout: Layout) -> int:
        return list_files(spark, f"{root}/{layout.name}").count()

    def time_query(layout: Layout) -> tuple[int, float, int]:
        start = time.perf_counter()
        layout_df = layout.read(spark, f"{root}/{layout.name}")
        query_df = (
            layout_df.filter(layout.on_day(day) & _is_checkout_view()).groupBy().count()
        )
        ((views,),) = query_df.collect()
        elapsed_ms = (time.perf_counter() - start) * 1000
        return views, elapsed_ms, sum(scan.files for scan in get_scan_metrics(query_df))

    write_layouts(events, root, json_codec)
    for layout, files_stored in zip(
        LAYOUTS, run_concurrently(spark, count_files, LAYOUTS), strict=True
    ):
        timings = [time_query(layout) for _ in range(num_runs)]
        best_ms = min(elapsed_ms for _, elapsed_ms, _ in timings)
        for run_no, (views, elapsed_ms, files_read) in enumerate(timings, 1):
            rows.append(
                (
                    layout.name,
                    run_no,
                    views,
                    elapsed_ms,
                    best_ms,
                    files_stored,
                    files_read,
                )
            )
    return literal_table(spark, rows, _TIMINGS_SCHEMA)


def lake_layout_comparison(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare bytes scanned by a one-day query on partitioned and flat JSON and Parquet."""
    events = read_table(spark, data_dir, "lake_events")
    return compare_layouts(events, create_work_folder(spark, "layouts"), day)


def small_file_cost(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare the storage size of one day's events written as 1, 24 and 240 files."""
    events = (
        read_table(spark, data_dir, "lake_events").filter(col("dt") == day).drop("dt")
    )
    return compare_file_counts(events, create_work_folder(spark, "small-files"))


def file_size_cost(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare one day's file count and storage size at 50,000, 2,000 and 200 rows per file."""
    events = (
        read_table(spark, data_dir, "lake_events").filter(col("dt") == day).drop("dt")
    )
    return compare_file_sizes(events, create_work_folder(spark, "file-sizes"))


def layout_query_timing(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Time a one-day query on partitioned and flat JSON and Parquet."""
    events = read_table(spark, data_dir, "lake_events")
    return time_layouts(events, create_work_folder(spark, "layouts"), day)


def _measure_copy(spark: SparkSession, location: str, label: Column) -> DataFrame:
    counts_df = read_files(spark, location, schemas.EVENT).agg(
        label,
        count("*").alias("events"),
        count_if(_is_checkout_view()).alias("checkout_views"),
    )
    storage_df = list_files(spark, location).agg(
        count("*").alias("files"), or_zero(F.sum("size_bytes")).alias("stored_bytes")
    )
    return _combine_single_rows(counts_df, storage_df)


def _is_checkout_view() -> Column:
    return col("name") == CHECKOUT_VIEW


def _measure_day_bytes(
    spark: SparkSession, location: str, layout: Layout, day: date
) -> DataFrame:
    if layout.file_format == PARQUET:
        read_columns = ["name"] if layout.dated else ["name", "received_at"]
        files_df = read_footers(spark, location)
        scan_bytes = sum_column_bytes(lit(read_columns))
    else:
        files_df = list_files(spark, location)
        scan_bytes = col("size_bytes")
    is_scanned = col("dt") == day if layout.dated else lit(True)
    return files_df.agg(
        or_zero(F.sum("size_bytes")).alias("stored_bytes"),
        sum_where(is_scanned, scan_bytes).alias("scanned_bytes"),
    )


def _combine_single_rows(row: DataFrame, other_row: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    other_struct = other_row.select(struct("*")).scalar()
    return row.withColumn("_other", other_struct).select(*row.columns, "_other.*")
