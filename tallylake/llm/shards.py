"""Write and read token shards: binary files stored in training order for sequential reads.

Document tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot in the training order, and each range of slots is stored as one file of raw
little-endian token ids. All sequences have the same byte size, so a reader can resume from any slot
with a single seek.

    manifest.json               the ``ShardLayout``
    shard-000000.bin            sequences for the first range of slots
    index/shard-000000.parquet  their documents and checksums; written once the shard is complete
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from tallylake.functions.columns import int_div, or_zero
from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch
from tallylake.llm.bpe import Codec
from tallylake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    read_documents,
    sanitise_text,
)
from tallylake.llm.files import new_file, open_file
from tallylake.llm.offsets import with_offsets
from tallylake.llm.permutation import permute
from tallylake.llm.scratch import ScratchTables, run_for_side_effects
from tallylake.session import get_shuffle_partitions, create_work_folder
from tallylake.sources import store

INDEX_SCHEMA = """
    slot long, sequence long, shard long, byte_offset long, n_tokens long, sha256 string,
    doc_ids array<long>, doc_starts array<long>
"""

# Number of write passes. Only one pass's shuffle data is on disk at a time, an interrupted job
# keeps its completed shards, and training can start as soon as the first shards are ready.
_PASSES = 4


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards. ``corpus`` is a checksum of the input."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator: int
    seed: int
    corpus: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @classmethod
    def read(cls, folder: str) -> Self:
        with open_file(f"{folder}/manifest.json") as file:
            return cls(**json.loads(file.read()))


def write_shards(
    docs: DataFrame,
    folder: str,
    codec: Codec,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    separator: str = "<|endoftext|>",
) -> ShardLayout:
    """Tokenise the full ``text`` of every row and write the shards to ``folder``.

    ``separator`` is appended to each document and pads the last sequence. A null or empty text
    produces only the separator, long texts span multiple sequences, duplicate rows are preserved,
    and empty input produces no shards. The only other column used is ``doc_id``, which may be null.
    The output depends on the rows and ``seed``, not on the partitioning. A rerun writes only the
    missing shards. Raises ``FileExistsError`` if ``folder`` was written with different input or
    options.
    """
    spark = docs.sparkSession
    separator_id = codec.special[separator]
    folder = store.qualified(spark, folder)
    dtype = "<u2" if codec.size <= 1 << 16 else "<u4"

    def encode_batch(texts: pa.Array) -> list:
        token_ids = codec.encode(texts)
        bounds = token_ids.offsets.to_numpy()
        tokens = np.insert(
            token_ids.values.to_numpy().astype(dtype), bounds[1:], separator_id
        )
        bounds = bounds + np.arange(len(bounds))
        return [arrays.binary_array(tokens, bounds).cast(pa.binary()), np.diff(bounds)]

    doc_texts = docs.select(*identity(), "text")
    encoded = arrays.with_arrow_columns(
        doc_texts, sanitise_text(), "tokens binary, size long", encode_batch
    ).drop("text")
    with ScratchTables(spark, "tokens") as scratch:
        docs_with_offsets = with_offsets(encoded, [], seed, scratch.save)
        checksum = bit_xor(xxhash64(*IDENTITY_COLUMNS, "offset"))
        total_tokens, corpus_checksum = docs_with_offsets.agg(
            or_zero(F.sum("size")), or_zero(checksum)
        ).first()
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            sequences_per_shard,
            dtype,
            separator_id,
            seed,
            corpus_checksum,
        )
        _claim_output_folder(spark, folder, layout)
        completed = set(store.list_child_names(spark, f"{folder}/index"))
        missing = [
            n
            for n in range(layout.shards)
            if f"{_shard_name(n)}.parquet" not in completed
        ]
        for shards in filter(len, np.array_split(missing, _PASSES)):
            _write_pass(
                docs_with_offsets.select("doc_id", "offset", "size", "tokens"),
                folder,
                layout,
                shards,
            )
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``INDEX_SCHEMA`` row per sequence: its location and its documents' token offsets."""
    if not ShardLayout.read(store.qualified(spark, folder)).shards:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the training sequences in slots ``[start, stop)``. Does not require a Spark session."""
    layout = ShardLayout.read(folder)
    slots = range(layout.sequences)[start:stop]
    while slots:
        shard, first_row = divmod(slots[0], layout.sequences_per_shard)
        n_rows = min(len(slots), layout.sequences_per_shard - first_row)
        with open_file(f"{folder}/{_shard_name(shard)}.bin") as file:
            file.seek(first_row * layout.stride)
            for _ in range(n_rows):
                yield np.frombuffer(file.read(layout.stride), layout.dtype)
        slots = slots[n_rows:]


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index with each sequence's padded token ``ids``. Fails on a checksum mismatch."""
    index, folder = read_index(spark, folder), store.qualified(spark, folder)

    def load_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_chunk = 1 + arrays.CHUNK_BYTES // ShardLayout.read(folder).stride
        for batch in batches:
            slots = batch["slot"].to_numpy()
            row_indices = np.arange(len(batch))
            bounds = np.union1d(
                arrays.run_bounds(slots - row_indices), row_indices[::rows_per_chunk]
            )
            yield from (
                _with_token_ids(batch[chunk], folder)
                for chunk in arrays.bounds_to_slices(bounds)
            )

    return index.mapInArrow(load_token_ids, f"{INDEX_SCHEMA}, ids array<int>")


def training_shards(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Write all documents as shards in shared storage and read the sequences back."""
    folder = create_work_folder(spark, "shards")
    write_shards(read_documents(spark, data_dir), folder, Codec(vocabulary))
    return read_shards(spark, folder)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}"


def _with_token_ids(index: pa.RecordBatch, folder: str) -> pa.RecordBatch:
    first_slot = index["slot"][0].as_py()
    sequences = np.stack(
        list(read_sequences(folder, first_slot, first_slot + len(index)))
    )
    if _checksums(sequences) != index["sha256"].to_pylist():
        raise OSError(
            f"{folder} is damaged within {len(index)} sequences from slot {first_slot}"
        )
    bounds = np.arange(len(index) + 1) * sequences.shape[1]
    return index.append_column(
        "ids", arrays.list_array(sequences.ravel().astype(np.int32), bounds)
    )


def _checksums(sequences: np.ndarray) -> list[str]:
    return [hashlib.sha256(sequence).hexdigest() for sequence in sequences]


def _claim_output_folder(spark: SparkSession, folder: str, layout: ShardLayout) -> None:
    if not store.exists(spark, f"{folder}/manifest.json"):
        with new_file(f"{folder}/manifest.json") as file:
            file.write(json.dumps(asdict(layout), indent=2).encode())
    if ShardLayout.read(folder) != layout:
        raise FileExistsError(f"{folder} holds shards of other documents or options")


def _write_pass(
    placed: DataFrame, folder: str, layout: ShardLayout, shards: np.ndarray
) -> None:
    """Write ``shards``. Slots are uniformly distributed, so range partitioning needs no sampling."""
    first_shard = int(shards[0])
    shard_span = int(shards[-1] - shards[0]) + 1
    n_partitions = min(len(shards), get_shuffle_partitions(placed.sparkSession))
    fragments = placed.mapInArrow(
        lambda batches: (
            _split_at_sequence_bounds(batch, layout, shards) for batch in batches
        ),
        "shard long, slot long, sequence long, start long, doc_id long, tokens binary",
    )
    run_for_side_effects(
        fragments.repartitionById(
            n_partitions,
            int_div((col("shard") - first_shard) * n_partitions, shard_span).cast(
                "int"
            ),
        )
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write_shard_range, folder=folder, layout=layout), "shard long"
        )
    )


def _split_at_sequence_bounds(
    docs: pa.RecordBatch, layout: ShardLayout, shards: np.ndarray
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and keep the fragments that belong to ``shards``."""
    offsets = docs["offset"].to_numpy()
    sizes = docs["size"].to_numpy()
    first_sequence = offsets // layout.sequence_length
    counts = (offsets + sizes - 1) // layout.sequence_length - first_sequence + 1
    doc_indices = arrays.repeat_indices(counts)
    sequence_ids = arrays.concat_ranges(first_sequence, counts)
    starts = np.maximum(offsets[doc_indices], sequence_ids * layout.sequence_length)
    bounds = np.append(
        arrays.sizes_to_bounds(sizes)[doc_indices] + starts - offsets[doc_indices],
        sizes.sum(),
    )
    tokens = arrays.binary_array(
        TextBatch(docs["tokens"]).data.view(layout.dtype), bounds
    )
    slots = permute(sequence_ids, layout.sequences, layout.seed)
    columns = {
        "shard": slots // layout.sequences_per_shard,
        "slot": slots,
        "sequence": sequence_ids,
        "start": starts % layout.sequence_length,
        "doc_id": docs["doc_id"].take(doc_indices),
        "tokens": tokens.cast(pa.binary()),
    }
    return pa.record_batch(columns).filter(np.isin(columns["shard"], shards))


def _write_shard_range(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "shard"):
        for shard_rows in arrays.bounds_to_slices(
            arrays.run_bounds(batch["shard"].to_numpy())
        ):
            _write_shard(batch[shard_rows], folder, layout)
            yield batch[shard_rows].select(["shard"])[:1]


def _write_shard(fragments: pa.RecordBatch, folder: str, layout: ShardLayout) -> None:
    bounds = arrays.run_bounds(fragments["slot"].to_numpy())
    token_bytes = TextBatch(fragments["tokens"])
    index = (
        fragments.select(["slot", "sequence", "shard"]).take(bounds[:-1]).to_pydict()
    )
    n_tokens = np.diff(token_bytes.bounds[bounds]) // np.dtype(layout.dtype).itemsize
    sequences = np.full(
        (len(n_tokens), layout.sequence_length), layout.separator, layout.dtype
    )
    token_mask = np.arange(layout.sequence_length) < n_tokens[:, None]
    sequences[token_mask] = token_bytes.data.view(layout.dtype)
    index |= {
        "byte_offset": np.arange(len(sequences)) * layout.stride,
        "n_tokens": n_tokens,
        "sha256": _checksums(sequences),
        "doc_ids": arrays.list_array(fragments["doc_id"], bounds),
        "doc_starts": arrays.list_array(fragments["start"], bounds),
    }
    name = _shard_name(index["shard"][0])
    with new_file(f"{folder}/{name}.bin") as file:
        file.write(sequences)
    with new_file(f"{folder}/index/{name}.parquet") as file:
        pq.write_table(pa.table(index), file)
