"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, with one file per bucket. Before inserting, the directory
splits any bucket that would overflow, doubling in size if needed. Each key range is then assigned
to a single task, which uses separate chaining and compares texts byte for byte, so a hash collision
never merges two different texts. Duplicates are combined map-side, before any shuffle: the writing
task receives a hot text once per input task, and never the ids of all its duplicates.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.functions.columns import or_zero
from tallylake.llm import arrays
from tallylake.llm.corpus import IDENTITY_COLUMNS, identity, read_documents
from tallylake.llm.directory import (
    KEY_BITS,
    MAX_DEPTH,
    HashDirectory,
    Page,
    bucket_prefix_range,
)
from tallylake.llm.files import new_file, open_file
from tallylake.llm.scratch import ScratchTables, write_table
from tallylake.session import get_shuffle_partitions, create_work_folder
from tallylake.sources import store

_MIN_BUCKET_BYTES = 64 << 10
# The histogram of incoming bytes uses this many more prefix bits than uniform data would need.
_SPARE_DEPTH = 4

_ROWS_SCHEMA = pa.schema(
    dict.fromkeys((*IDENTITY_COLUMNS, "row", "entry", "copies"), pa.int64())
    | {"text": pa.binary()}
)
_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
    }
)
_OUTCOMES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("entry", "keep_id", "keep_row", "group_size", "bucket", "size"), pa.int64()
    )
    | {"text_sha256": pa.string()}
)


@dataclass(slots=True)
class _ChainEntry:
    """A distinct text in a collision chain. ``keep_row`` is set if the retained row is new."""

    key: int
    text: bytes
    keep_id: int | None = None
    copies: int = 0
    keep_row: int | None = None


def index_texts(
    docs: DataFrame,
    folder: str,
    earlier: str | None = None,
    fold_case: bool = True,
    keep_largest: bool = True,
    bucket_bytes: int = 64 << 20,
    hash_of: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Write an index of ``docs`` to a new ``folder`` and return one result row per input row.

    The columns are ``doc_id, checksum, keep_id, group_size, kept, text_sha256``. Texts are compared
    byte for byte, after ASCII lowercasing if ``fold_case`` is set; null is treated as empty. Exactly
    one row per duplicate group is ``kept``, even among identical rows: the one with the largest
    ``doc_id``, or the smallest if ``keep_largest`` is false. Null ids rank last. Texts are never
    truncated, other columns are ignored, and empty input produces an empty index.

    If ``earlier`` points to a previous index built with the same options, groups also include its
    documents, whose texts are read in place without a shuffle. That index is not modified, and the
    new one references its files for buckets with no new entries. The hash directory is written last.
    """
    spark = docs.sparkSession
    if store.list_child_names(spark, folder):
        raise FileExistsError(folder)
    folder = store.qualified(spark, folder)
    directory = (
        HashDirectory.read(store.qualified(spark, earlier))
        if earlier
        else HashDirectory()
    )

    with ScratchTables(spark, "copies") as scratch:
        row_id = monotonically_increasing_id().alias("row")
        text = col("text").cast("binary")
        numbered_docs = docs.select(*identity(), row_id, text)
        rows = scratch.save(
            numbered_docs.mapInArrow(
                lambda batches: _merge_duplicates(batches, fold_case, keep_largest),
                from_arrow_schema(_ROWS_SCHEMA),
            ).withColumns(
                {
                    "key": shiftrightunsigned(hash_of(col("text")), 1),
                    "size": length("text"),
                }
            )
        )
        entries = rows.where(col("size").isNotNull())
        _split_full_buckets(directory, entries, bucket_bytes)
        page_paths = spark.sparkContext.broadcast(
            {b: page.path for b, page in directory.pages.items()}
        )
        upsert_results = scratch.save(
            _partition_by_bucket_range(entries, directory).mapInArrow(
                lambda batches: _upsert_entries(
                    batches, page_paths.value, folder, keep_largest
                ),
                from_arrow_schema(_OUTCOMES_SCHEMA),
            )
        )
        is_kept = col("row").eqNullSafe(col("keep_row")).alias("kept")
        result = rows.join(upsert_results, "entry")
        result = result.select(
            *IDENTITY_COLUMNS, "keep_id", "group_size", is_kept, "text_sha256"
        )
        result = write_table(result, f"{folder}/documents")
        for bucket, size in (
            upsert_results.select("bucket", "size").distinct().collect()
        ):
            directory.pages[bucket] = Page(_page_path(folder, bucket), size)
    directory.write(folder)
    return result


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Run ``index_texts`` with a temporary index scoped to the Spark application."""
    return index_texts(docs, create_work_folder(docs.sparkSession, "index"), **options)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("checksum")


def _rank(doc_id: int | None, keep_largest: bool) -> tuple:
    """Return a sort key for duplicate rows; the highest-ranked row is retained."""
    return () if doc_id is None else (doc_id if keep_largest else -doc_id,)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for chunk in arrays.chunks(arrays.estimate_sizes(batch["text"])):
            yield batch[chunk].to_pylist()


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch], fold_case: bool, keep_largest: bool
) -> Iterator[pa.RecordBatch]:
    """Give duplicates a shared ``entry`` and null out the text of all but the top-ranked row.

    That row is buffered until a chunk contains no more duplicates of it. A hot text is therefore
    emitted once per task, and a task holds at most two chunks in memory.
    """
    normalise = bytes.lower if fold_case else bytes
    previous = {}
    for rows in _iter_chunks(batches):
        current, duplicates = {}, []
        for row in rows:
            text = normalise(row["text"] or b"")
            row |= {"text": text, "entry": row["row"], "copies": 1}
            if duplicate := current.get(text) or previous.pop(text, None):
                merged = {
                    "entry": duplicate["entry"],
                    "copies": duplicate["copies"] + 1,
                }
                if _rank(duplicate["doc_id"], keep_largest) >= _rank(
                    row["doc_id"], keep_largest
                ):
                    row, duplicate = duplicate, row
                row |= merged
                duplicates.append(duplicate | merged | {"text": None})
            current[text] = row
        yield pa.RecordBatch.from_pylist(
            [*duplicates, *previous.values()], _ROWS_SCHEMA
        )
        previous = current
    yield pa.RecordBatch.from_pylist(list(previous.values()), _ROWS_SCHEMA)


def _key_prefix(bits: int) -> Column:
    return shiftright("key", KEY_BITS - bits).alias("prefix")


def _split_full_buckets(
    directory: HashDirectory, entries: DataFrame, bucket_bytes: int
) -> None:
    """Split buckets so they fit within ``bucket_bytes`` and can be spread across all tasks."""
    (total_bytes,) = entries.agg(or_zero(F.sum("size"))).first()
    total_bytes += sum(page.size for page in directory.pages.values())
    bytes_per_partition = total_bytes // get_shuffle_partitions(entries.sparkSession)
    capacity = min(bucket_bytes, max(bytes_per_partition, _MIN_BUCKET_BYTES))
    bits = min(
        max(directory.depth, (total_bytes // capacity).bit_length() + _SPARE_DEPTH),
        MAX_DEPTH,
    )
    prefix_sizes = (
        entries.groupBy(_key_prefix(bits)).agg(F.sum("size").alias("size")).toArrow()
    )
    incoming_bytes = np.zeros(1 << bits, np.int64)
    incoming_bytes[prefix_sizes["prefix"].to_numpy()] = prefix_sizes["size"].to_numpy()
    directory.make_room(incoming_bytes, capacity)


def _partition_by_bucket_range(
    entries: DataFrame, directory: HashDirectory
) -> DataFrame:
    """Partition entries into bucket-aligned key ranges and sort each partition by bucket."""
    spark = entries.sparkSession
    bounds = arrays.run_bounds(directory.slots)
    num_partitions = min(get_shuffle_partitions(spark), len(directory.pages))
    partition_ids = (
        arrays.repeat_indices(np.diff(bounds)) * num_partitions // len(directory.pages)
    )
    slots = {
        "prefix": np.arange(len(partition_ids)),
        "bucket": directory.slots,
        "owner": partition_ids,
    }
    return (
        entries.select(
            _key_prefix(directory.depth),
            "key",
            "text",
            "entry",
            "row",
            "doc_id",
            "copies",
        )
        .join(broadcast(spark.createDataFrame(pa.table(slots))), "prefix")
        .repartitionById(num_partitions, col("owner").cast("int"))
        .sortWithinPartitions("bucket")
    )


def _upsert_entries(
    batches: Iterator[pa.RecordBatch],
    page_paths: dict[int, str | None],
    folder: str,
    keep_largest: bool,
) -> Iterator[pa.RecordBatch]:
    """Upsert entries into their buckets, holding one bucket in memory at a time."""
    rank = partial(_rank, keep_largest=keep_largest)
    entries = (entry for chunk in _iter_chunks(batches) for entry in chunk)
    for bucket, bucket_entries in groupby(entries, itemgetter("bucket")):
        chains, upserted = _read_chains(page_paths[bucket], bucket), []
        for entry in bucket_entries:
            chain = chains[entry["key"]]
            node = next((node for node in chain if node.text == entry["text"]), None)
            if node is None:
                chain.append(node := _ChainEntry(entry["key"], entry["text"]))
            if not node.copies or rank(entry["doc_id"]) > rank(node.keep_id):
                node.keep_id, node.keep_row = entry["doc_id"], entry["row"]
            node.copies += entry["copies"]
            upserted.append((entry["entry"], node))
        size = _write_chains(chains, _page_path(folder, bucket))
        results = [
            (
                entry_id,
                node.keep_id,
                node.keep_row,
                node.copies,
                bucket,
                size,
                _sha256(node.text),
            )
            for entry_id, node in upserted
        ]
        yield pa.record_batch(list(zip(*results, strict=True)), _OUTCOMES_SCHEMA)


def _sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _page_path(folder: str, bucket: int) -> str:
    return f"{folder}/pages/{bucket}.parquet"


def _read_chains(page_path: str | None, bucket: int) -> dict[int, list[_ChainEntry]]:
    chains = defaultdict(list)
    key_range = bucket_prefix_range(bucket, KEY_BITS)
    if page_path:
        key_filters = [
            ("key", ">=", key_range.start),
            ("key", "<=", key_range.stop - 1),
        ]
        with open_file(page_path) as file:
            bucket_table = pq.read_table(file, filters=key_filters)
        for row in bucket_table.to_pylist():
            chains[row["key"]].append(_ChainEntry(**row))
    return chains


def _write_chains(chains: dict[int, list[_ChainEntry]], path: str) -> int:
    nodes = [node for key in sorted(chains) for node in chains[key]]
    page = pa.table(
        {name: [getattr(node, name) for node in nodes] for name in _PAGE_SCHEMA.names},
        _PAGE_SCHEMA,
    )
    with new_file(path) as file:
        pq.write_table(page, file, compression="zstd", use_dictionary=False)
    return sum(len(node.text) for node in nodes)
