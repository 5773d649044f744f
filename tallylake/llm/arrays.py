"""Represent text batches as flat arrays for vectorised processing without per-word loops."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from tallylake.functions.columns import with_pushdown_barrier
from tallylake.llm.corpus import unique_column_name

# Target amount of text a task processes at a time. A longer text is still processed whole.
CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 128


def with_arrow_columns(
    df: DataFrame,
    input_column: Column,
    schema: str,
    kernel: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to chunks of ``input_column``.

    Existing columns with the same names are replaced. The other columns never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunks(estimate_sizes(values), chunk_bytes):
                yield pa.StructArray.from_arrays(
                    kernel(values[chunk]), result_type.names
                )
        # The Python worker is reused and would otherwise retain this memory while other steps run.
        pa.default_memory_pool().release_unused()

    result_column = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_column,
        with_pushdown_barrier(arrow_udf(apply_kernel, result_type)(input_column)),
    )
    return result_df.withColumns(
        {name: col(result_column)[name] for name in result_type.names}
    ).drop(result_column)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no group spans batches. Each group must fit in memory."""
    pending, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if keys[-1] != last_key:
            last_group_start = run_bounds(keys)[-2]
            last_key = keys[-1]
            if pending or last_group_start:
                yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending, batch = [], batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def estimate_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each text or list, plus a fixed overhead that limits rows per chunk.

    A struct is measured by its first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW


def chunks(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> list[slice]:
    """Split items into slices of about ``target_size``, which a slice's last item may overrun."""
    return bounds_to_slices(run_bounds(sizes_to_bounds(sizes)[:-1] // target_size))


def bounds_to_slices(bounds: np.ndarray) -> list[slice]:
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def repeat_indices(sizes: np.ndarray) -> np.ndarray:
    """Return an array with each index ``i`` repeated ``sizes[i]`` times."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    data = np.ascontiguousarray(data)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise lists of records as opaque binary values to avoid per-record work in Spark."""
    return binary_array(records.view(np.uint8), bounds * records.itemsize).cast(
        pa.binary()
    )


def unpack_records(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise ``pack_records`` output into a flat record array and the length of each list."""
    packed = TextBatch(values)
    return packed.data.view(dtype), np.diff(packed.bounds) // dtype.itemsize


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_lists(bounds: np.ndarray, **fields: pa.Array | np.ndarray) -> pa.Array:
    return list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )


def byte_mask(characters: str) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def all_characters() -> pa.Array:
    """Return one string per code point for building lookup tables. Surrogates map to ``?``."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = ord("?")
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return binary_array(data, bounds).cast(pa.large_string())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


class TextBatch:
    """Texts stored as a flat UTF-8 ``data`` buffer with offsets in ``bounds``.

    Nulls are treated as empty strings.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word start and end offsets, and the word index bounds of each text.

        Words are separated by ASCII whitespace.
        """
        starts, ends = self.runs(_is_word_byte(self.data))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return line start and end offsets, and the line index bounds of each text.

        Lines include their trailing line feed.
        """
        line_bounds = np.union1d(
            self.bounds, np.flatnonzero(self.data == ord("\n")) + 1
        )
        return (
            line_bounds[:-1],
            line_bounds[1:],
            np.searchsorted(line_bounds, self.bounds),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def offsets(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their texts."""
        continuation_positions = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.bounds[text_indices]
        continuation_counts = np.searchsorted(
            continuation_positions, positions
        ) - np.searchsorted(continuation_positions, starts)
        return (positions - starts - continuation_counts).astype(np.int32)


class WordBatch:
    """The dictionary-encoded, lowercased words of a text batch.

    ``starts`` and ``ends`` are byte positions, ``bounds`` delimits each text's words, and ``ids``
    indexes into ``vocabulary``, so per-word operations run once per distinct spelling.
    """

    def __init__(self, texts: TextBatch):
        self.starts, self.ends, self.bounds = texts.words()
        words = binary_array(
            texts.data[_is_word_byte(texts.data)],
            sizes_to_bounds(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
