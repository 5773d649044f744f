"""Versioned tables built on Spark's partitioned writes, with atomic commits, idempotent per batch.

Each write goes to a new folder that becomes visible only when a commit references it. As a result,
an interrupted write leaves the previous version readable, a replayed micro-batch is skipped, and
only one of two concurrent writers can commit. Updates rewrite the affected partitions
(copy-on-write), so a read is always a plain scan.

Compaction and cleanup are not automatic. Call ``compact`` when small files accumulate, and delete
``unused_folders`` once no reader needs them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright
from pyspark.sql.types import StructType

from tallylake.functions.columns import or_false
from tallylake.operators.joins import KeyFilter, join_on_keys
from tallylake.session import MAX_PUSHED_VALUES, cached, get_shuffle_partitions
from tallylake.sources import store
from tallylake.sources.commits import BatchId, Commit, folder_prefix, new_folder_name
from tallylake.sources.files import PARQUET, read_files, write_files
from tallylake.sources.tables import literal_table

_DEFINITION_FIELDS = ("schema", "key", "file_format", "partition", "buckets")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TASKS_PER_BUCKET = 8

# Keep Parquet pages small, because a lookup decodes one page per key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


def default_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count sized to the cluster, for tables that receive updates."""
    return max(1, get_shuffle_partitions(spark) // _TASKS_PER_BUCKET)


@dataclass
class StoredTable:
    """A snapshot of a table at the time it was opened, plus writes made through this instance.

    The table is partitioned by the ``partition`` column if set, otherwise into ``buckets`` ranges
    of the key hash. An existing table keeps its original bucket count. Parquet files are sorted by
    key hash so that lookups can use page statistics for data skipping.

    Each write returns its row count, or 0 if its ``batch_id`` was already applied.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str] = ()
    file_format: str = PARQUET
    partition: str | None = None
    buckets: int = 1

    def __post_init__(self) -> None:
        self._struct = StructType.fromDDL(self.schema)
        self._commit = Commit.latest(self.spark, self.location)
        self.buckets = self._commit.definition.get("buckets", self.buckets)
        self._is_hashed = bool(self.key) and self.file_format == PARQUET

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table using the definition in its latest commit."""
        if definition := Commit.latest(spark, location).definition:
            return cls(spark, location, **definition)
        raise FileNotFoundError(f"there is no stored table at {location}")

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return self._commit.version == 0

    def has_applied(self, batch_id: BatchId | None) -> bool:
        return batch_id is not None and batch_id.number <= self._commit.batches.get(
            batch_id.writer, -1
        )

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted writes, except any that may still commit."""
        all_folders = store.matches(self.spark, self.location, "commit=*/*=*")
        next_version_prefix = folder_prefix(self._commit.version + 1)
        unused = sorted(set(all_folders) - set(self._commit.folders))
        return [
            f"{self.location}/{folder}"
            for folder in unused
            if folder < next_version_prefix
        ]

    def read(self) -> DataFrame:
        return self._scan(self._commit.folders)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        if not self._commit.folders:
            return self.read()
        return KeyFilter(rows, self.key).matches(self._probe(rows))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Run a cheaper ``lookup`` that may return false positives, for joining with ``rows``."""
        if not self._commit.folders:
            return self.read()
        return KeyFilter(rows, self.key).candidates(self._probe(rows))

    def last_written(self) -> DataFrame:
        """Return the rows added, or the partitions rewritten, by the latest write."""
        prefix = folder_prefix(self._commit.version)
        return self._scan(
            [folder for folder in self._commit.folders if folder.startswith(prefix)]
        )

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> int:
        return self._write(rows, batch_id, keeping=[])

    def start_over(self, rows: DataFrame) -> int:
        """Overwrite the table and clear its record of applied batches."""
        return self._write(rows, None, keeping=[], forget_batches=True)

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, **options: str | int
    ) -> int:
        """Append rows without checking for duplicate keys. Pass ``options`` to Spark's writer."""
        return self._write(rows, batch_id, keeping=self._commit.folders, **options)

    def insert_missing(self, rows: DataFrame, batch_id: BatchId | None = None) -> int:
        """Insert rows whose key is not yet in the table. ``rows`` must be unique by key."""
        if self.has_applied(batch_id) or not self._commit.folders:
            return self.append(rows, batch_id)
        with cached(rows):
            missing_df = join_on_keys(
                rows, self.candidates(rows), self.key, "left_anti"
            )
            return self.append(missing_df, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        delete_where: Column | None = None,
    ) -> int:
        """Insert or replace rows by key. ``rows`` must be unique by key.

        Rows matching ``delete_where`` delete their key instead. A key must not change partition.
        """
        is_retained = lit(True) if delete_where is None else ~or_false(delete_where)
        if self.has_applied(batch_id) or not self._commit.folders:
            return self.replace(rows.filter(is_retained), batch_id)
        with cached(rows):
            partition_value = coalesce(
                self._partition_value().cast("string"), lit(_NULL_PARTITION)
            )
            partition_counts = dict(
                self._declared(rows).groupBy(partition_value).count().collect()
            )
            affected_folders, unchanged_folders = self._split_folders(
                partition_counts.__contains__
            )
            unchanged_df = join_on_keys(
                self._scan(affected_folders), rows, self.key, "left_anti"
            )
            self._write(
                unchanged_df.union(self._declared(rows.filter(is_retained))),
                batch_id,
                keeping=unchanged_folders,
            )
        return sum(partition_counts.values())

    def drop_partitions(self, is_expired: Callable[[str], bool]) -> None:
        """Drop partitions whose string value satisfies ``is_expired``, without reading any data."""
        expired_folders, retained_folders = self._split_folders(is_expired)
        if expired_folders:
            self._publish(retained_folders, self._commit.batches)

    def compact(self) -> int:
        """Rewrite the table as one folder of well-sized files per partition."""
        return self.replace(self.read().hint("rebalance"))

    def _key_hash(self) -> Column:
        return F.hash(
            *(col(name).cast(self._struct[name].dataType) for name in self.key)
        )

    def _hash_range(self, num_ranges: int) -> Column:
        return shiftright((self._key_hash().cast("bigint") + 2**31) * num_ranges, 32)

    def _partition_value(self) -> Column:
        if self.partition:
            return col(self.partition)
        return self._hash_range(self.buckets) if self.buckets > 1 else lit(0)

    def _split_folders(
        self, predicate: Callable[[str], bool]
    ) -> tuple[list[str], list[str]]:
        matched, unmatched = [], []
        for folder in self._commit.folders:
            (
                matched if predicate(unquote(folder.rpartition("=")[2])) else unmatched
            ).append(folder)
        return matched, unmatched

    def _probe(self, rows: DataFrame) -> DataFrame:
        """Scan the table, pushing down a key hash filter if ``rows`` has few enough keys."""
        if self._is_hashed:
            hashes = (
                rows.select(self._key_hash()).distinct().take(MAX_PUSHED_VALUES + 1)
            )
            if len(hashes) <= MAX_PUSHED_VALUES:
                hash_filter = col("_key_hash").isin([value for (value,) in hashes])
                return self._scan(self._commit.folders, hash_filter)
        return self.read()

    def _scan(
        self, folders: Sequence[str], condition: Column | None = None
    ) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], self.schema)
        paths = [f"{self.location}/{f}" for f in folders]
        schema = f"{self.schema}, _key_hash int"
        df = read_files(
            self.spark, paths, schema, self.file_format, basePath=self.location
        )
        return (df if condition is None else df.filter(condition)).select(
            self._struct.names
        )

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self._struct)
        )

    def _write(
        self,
        rows: DataFrame,
        batch_id: BatchId | None,
        keeping: Sequence[str],
        forget_batches: bool = False,
        **options: str | int,
    ) -> int:
        if self.has_applied(batch_id):
            return 0
        folder_name = new_folder_name(self._commit.version + 1)
        partition_col = self.partition or "bucket"
        rows = self._declared(rows).withColumn(partition_col, self._partition_value())
        shuffle_keys = [partition_col] if self.partition else []
        if self._is_hashed:
            rows = rows.withColumn("_key_hash", self._key_hash())
            shuffle_keys = shuffle_keys or [
                self._hash_range(get_shuffle_partitions(self.spark) * 2)
            ]
            options |= {"sort_by": ["_key_hash"], **_SMALL_PAGE_OPTIONS}
        path = f"{self.location}/{folder_name}"
        row_count = write_files(
            rows,
            path,
            self.file_format,
            [partition_col],
            spread_by=shuffle_keys,
            **options,
        )
        new_folders = store.matches(self.spark, self.location, f"{folder_name}/*=*")
        applied_batches = {} if forget_batches else dict(self._commit.batches)
        self._publish(
            [*keeping, *new_folders],
            applied_batches | dict([batch_id] if batch_id else []),
        )
        return row_count

    def _publish(self, folders: Sequence[str], applied_batches: dict[str, int]) -> None:
        definition = {name: getattr(self, name) for name in _DEFINITION_FIELDS}
        commit = Commit(self._commit.version + 1, definition, folders, applied_batches)
        commit.publish(self.spark, self.location)
        self._commit = commit
