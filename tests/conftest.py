import os
from pathlib import Path

import pytest

from tallylake.operators.slices import ROWS_PER_SLICE_CONF
from tallylake.session import configure, local_session
from tallylake.sources import schemas
from tests.odd_rows import build_edge_case_table
from tests.support import Feed

# Disable the optimising JIT compiler: it would use half the suite's CPU time with no gain on tiny inputs.
SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(os.cpu_count(), SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """A session in which a few dozen rows trigger skew handling and span multiple Arrow batches."""
    session = configure(spark.newSession())
    session.conf.set(ROWS_PER_SLICE_CONF, "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """The sample dataset with hot keys, duplicates, nulls, ties and malformed text added."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in schemas.TABLES:
        Feed(data_dir, name).add_table(build_edge_case_table(sample_dir, name))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLES:
        Feed(data_dir, name).add()
    return str(data_dir)
