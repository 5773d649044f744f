"""Atomic commits of a table's data directories and the IDs of the batches they contain."""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from tallylake.sources import store


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one had read the table."""


class BatchId(NamedTuple):
    """Idempotency key for a write: a writer ID and a monotonically increasing batch number."""

    writer: str
    number: int


class Commit(NamedTuple):
    """A table version: its definition, its data directories, and each writer's last batch number."""

    version: int = 0
    definition: Mapping = {}
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = {}

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Self:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if store.exists(spark, _commit_path(location, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        commit_json = (
            store.read_text(spark, _commit_path(location, version)) if version else "{}"
        )
        return cls(**json.loads(commit_json))

    def publish(self, spark: SparkSession, location: str) -> None:
        commit_json = json.dumps(self._asdict())
        if not store.create_if_absent(
            spark, _commit_path(location, self.version), commit_json
        ):
            raise ConcurrentWriteError(f"another writer has changed {location}")


def folder_prefix(version: int) -> str:
    return f"commit={version:010d}"


def new_folder_name(version: int) -> str:
    """Return a directory name that is unique to this attempt and sorts after earlier versions."""
    return f"{folder_prefix(version)}-{uuid.uuid4().hex[:12]}"


def _commit_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version:010d}"
