"""Find duplicate passages regardless of paragraph boundaries, such as a mid-paragraph quotation.

Each fixed-length sliding window of words is treated as its own paragraph with a single LSH band:
its minimum shingle hash, called the anchor. Identical windows have the same anchor, so there are no
false negatives. Adjacent windows usually share an anchor and are shuffled as one span. If all spans
with an anchor have identical content, their windows need no further comparison. Only the remaining
spans are compared window by window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch
from tallylake.llm.collisions import EntrySpec, find_shared_entries
from tallylake.llm.corpus import IDENTITY_COLUMNS
from tallylake.llm.scratch import ScratchTables
from tallylake.llm.shingles import RollingWordHasher

_RUN_DTYPE = np.dtype(
    [("anchor", "<i8"), ("content", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_SPAN_ENTRY_SPEC = EntrySpec(_RUN_DTYPE, keys=("anchor",), compared=("content",))
_WINDOW_ENTRY_SPEC = EntrySpec(_RUN_DTYPE, keys=("content", "anchor"))
_DUPLICATES_SCHEMA = "doc_id long, checksum long, start int, end int, kept_in long"


def find_shared_spans(docs: DataFrame) -> DataFrame:
    """Return the spans in ``stretches`` whose anchor occurs under more than one ``doc_id``.

    ``kept_in`` is the minimum of those ids. ``is_uniform`` is true if all spans with that anchor
    have identical content.
    """
    return find_shared_entries(
        docs.select(*IDENTITY_COLUMNS, col("stretches").alias("entries")),
        _SPAN_ENTRY_SPEC,
        lambda matches: matches.select(
            [*IDENTITY_COLUMNS, "start", "end", "kept_in", "anchor", "is_uniform"]
        ),
        f"{_DUPLICATES_SCHEMA}, anchor long, is_uniform boolean",
    )


def find_unresolved_spans(shared_spans: DataFrame) -> DataFrame:
    """Collect each document's spans that need window-by-window comparison into ``stretches``."""
    return (
        shared_spans.filter(~col("is_uniform"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set(struct("anchor", "start", "end")).alias("stretches"))
    )


def find_duplicate_passages(
    shared_spans: DataFrame,
    unresolved_spans: DataFrame,
    min_words: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Find passages that also occur in a document with a lower ``doc_id``.

    ``unresolved_spans`` must include each document's ``text``. Returns
    ``doc_id, checksum, start, end, kept_in``, with offsets measured in words. Passages may overlap,
    and their union covers exactly the duplicate windows.
    """
    columns = [*IDENTITY_COLUMNS, "start", "end", "kept_in"]

    def merge_windows(windows: pa.Table) -> pa.Table:
        """Merge duplicate windows starting in the same ``min_words`` bucket, as they overlap."""
        duplicates = windows.filter(pc.greater(windows["doc_id"], windows["kept_in"]))
        return (
            duplicates.append_column("part", pc.divide(duplicates["start"], min_words))
            .group_by([*IDENTITY_COLUMNS, "kept_in", "part"], use_threads=False)
            .aggregate([("start", "min"), ("end", "max")])
            .rename_columns({"start_min": "start", "end_max": "end"})
            .select(columns)
        )

    windows = arrays.with_arrow_columns(
        unresolved_spans,
        struct("text", "stretches"),
        "entries binary",
        lambda rows: [_extract_windows(*rows.flatten(), min_words)],
    )
    windows = scratch.save(windows.select(*IDENTITY_COLUMNS, "entries"))
    resolved_spans = shared_spans.filter(
        col("is_uniform") & (col("doc_id") > col("kept_in"))
    )
    return resolved_spans.select(columns).union(
        find_shared_entries(
            windows, _WINDOW_ENTRY_SPEC, merge_windows, _DUPLICATES_SCHEMA
        )
    )


def extract_spans(hasher: RollingWordHasher, window_size: int) -> pa.Array:
    """Return each text's spans as packed binary records."""
    shingle_size = max(1, window_size // 3)
    minima = hasher.of_runs(
        np.arange(len(hasher.starts) - shingle_size + 1), shingle_size
    )
    width = shingle_size
    while width < window_size:
        step = min(width - shingle_size + 1, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    counts = np.maximum(np.diff(hasher.bounds) - window_size + 1, 0)
    starts = arrays.concat_ranges(hasher.bounds[:-1], counts)
    text_indices = arrays.repeat_indices(counts)
    anchors = minima.take(starts)
    bounds = np.union1d(arrays.run_bounds(anchors), arrays.sizes_to_bounds(counts))
    first_windows = bounds[:-1]
    sizes = np.diff(bounds) + window_size - 1
    return _pack_runs(
        hasher,
        text_indices[first_windows],
        anchors[first_windows],
        starts[first_windows],
        sizes,
    )


def _extract_windows(texts: pa.Array, spans: pa.Array, window_size: int) -> pa.Array:
    hasher = RollingWordHasher(TextBatch(texts))
    anchors, starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    text_indices = arrays.repeat_indices(pc.list_value_length(spans).to_numpy())
    counts = ends - starts - window_size + 1
    starts = arrays.concat_ranges(hasher.bounds[text_indices] + starts, counts)
    text_indices = text_indices.repeat(counts)
    return _pack_runs(hasher, text_indices, anchors.repeat(counts), starts, window_size)


def _pack_runs(
    hasher: RollingWordHasher,
    text_indices: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
) -> pa.Array:
    records = np.empty(len(starts), _RUN_DTYPE)
    records["anchor"] = anchors.view(np.int64)
    records["content"] = hasher.of_runs(starts, sizes).view(np.int64)
    records["start"] = starts - hasher.bounds[text_indices]
    records["end"] = records["start"] + sizes
    return arrays.pack_records(
        records, np.searchsorted(text_indices, np.arange(len(hasher.bounds)))
    )
