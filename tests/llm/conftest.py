import os
from pathlib import Path

import pytest

from tallylake.llm.bpe import Codec
from tallylake.llm.tiles import BLOCK_BYTES_CONF
from tallylake.session import configure


@pytest.fixture(scope="session")
def codec() -> Codec:
    return Codec()


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with blocks and Arrow batches small enough for a few documents to fill."""
    session = configure(spark.newSession())
    session.conf.set(BLOCK_BYTES_CONF, "16000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
