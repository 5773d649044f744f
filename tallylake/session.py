"""Spark session configuration, the shared working directory, and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources import store

# Parquet skips pages for an IN filter only if Spark pushes down the individual values.
MAX_PUSHED_VALUES = 256

REQUIRED_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_VALUES),
    "spark.sql.session.timeZone": "UTC",
    # Duplicate JSON keys resolve to the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Without this, a small cached DataFrame is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# These settings do not affect written data or returned results.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session; disabling isolation lets them share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_TUNING_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    # In local mode, Hadoop spawns a process for every file it creates, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for ``spark-submit``, which supplies the master and resource settings."""
    options = {**TUNING_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName("tallylake").config(map=options).getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session for development and tests."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        {**LOCAL_TUNING_SETTINGS, **resource_settings, **(settings or {})}
    )


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block. This affects all threads using the session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_max_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Return ``spark``, or a copy if needed, with at most ``max_partitions`` shuffle partitions."""
    if get_shuffle_partitions(spark) <= max_partitions:
        return spark
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Spark rejects changes to application-level settings, which both sessions already share.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    new_session.conf.set("spark.sql.shuffle.partitions", max_partitions)
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(store.qualified(spark, configured_dir) + "/")
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory, to be deleted on application exit."""
    work_dir = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    store.make_temporary_folder(spark, work_dir)
    return work_dir


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, leaving an existing cache untouched.

    Caching helps after a shuffle or JSON parsing. A plain Parquet scan is cheaper to repeat.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
