"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallylake.session import create_work_folder
from tallylake.sources import store

_WRITE_SETTINGS = {
    # Shuffle files are never reread once the table is written, so clean them up to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each has several off-heap copies, and tasks process smaller chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new folder as Parquet and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with _write_settings(spark):
        rows.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def run_for_side_effects(rows: DataFrame) -> None:
    """Evaluate ``rows`` with the noop sink to trigger side effects, such as tasks writing files."""
    with _write_settings(rows.sparkSession):
        rows.write.format("noop").mode("append").save()


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as a table that persists for the lifetime of the application."""
    return write_table(rows, f"{create_work_folder(rows.sparkSession, label)}/rows")


class ScratchTables:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_work_folder(spark, label)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        store.remove_temporary_folder(self._spark, self._folder)

    def save(self, rows: DataFrame) -> DataFrame:
        self._tables += 1
        return write_table(rows, f"{self._folder}/{self._tables}")


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
