"""Convert raw JSON lines into the typed Parquet lake.

Raw files are left unmodified so that the refined lake can always be rebuilt.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tallylake.functions.clock import business_day
from tallylake.session import create_work_folder
from tallylake.sources import schemas
from tallylake.sources.files import (
    JSON_LINES,
    read_files,
    replace_files,
    require_disjoint_paths,
    write_files,
)
from tallylake.sources.tables import read_table


class RefineResult(NamedTuple):
    rows: int
    unreadable_lines: int


def land_raw(events: DataFrame, raw: str) -> int:
    """Write ``events`` to a new location as JSON lines, partitioned by ``dt``."""
    return write_files(events, raw, JSON_LINES, ["dt"])


def refine(spark: SparkSession, raw: str, refined: str) -> RefineResult:
    """Overwrite ``refined`` with the raw events, partitioned by business day of ``received_at``.

    The partition column is named ``dt_kst`` so it is not mistaken for a UTC date. Rows are sorted
    by ``name``, which most queries filter on. Lines that are malformed or lack ``received_at`` are
    counted and skipped, and remain in the raw files.
    """
    require_disjoint_paths(spark, raw, refined)
    raw_df = read_files(
        spark, raw, f"{schemas.EVENT}, _corrupt_record string", JSON_LINES
    )
    is_valid = col("_corrupt_record").isNull() & col("received_at").isNotNull()
    rejected_metrics = Observation()
    valid_df = (
        raw_df.observe(rejected_metrics, count_if(~is_valid).alias("rows"))
        .filter(is_valid)
        .drop("_corrupt_record", "dt")
        .withColumn("dt_kst", business_day("received_at"))
    )
    row_count = replace_files(valid_df, refined, folders=["dt_kst"], sort_by=["name"])
    # Spark prunes a stage that produced no rows from the plan, along with its observed metrics.
    return RefineResult(
        row_count, rejected_metrics.get["rows"] if row_count else raw_df.count()
    )


def read_refined(spark: SparkSession, refined: str) -> DataFrame:
    return read_files(spark, refined, f"{schemas.EVENT}, dt_kst date")


def write_partitioned_by_day(events: DataFrame, lake: str) -> DataFrame:
    """Write ``events`` to a new location as Parquet, partitioned by ``dt``, and read it back."""
    write_files(events, lake, folders=["dt"])
    return read_files(events.sparkSession, lake, schemas.LAKE_EVENTS)


def lake_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the events as raw JSON lines, refine them to Parquet and return the refined lake."""
    work_dir = create_work_folder(spark, "refine")
    land_raw(read_table(spark, data_dir, "lake_events"), f"{work_dir}/raw")
    refine(spark, f"{work_dir}/raw", f"{work_dir}/refined")
    return read_refined(spark, f"{work_dir}/refined")
