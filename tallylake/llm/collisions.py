"""Find hashes shared by multiple documents, when the vast majority occur in only one.

Shuffling and joining one row per hash costs far more than computing the hash, so entries are packed
into binary values. Spark groups them first by hash bucket, to find the shared ones, and then by
source batch. The number of buckets scales with the input to keep each bucket small.

A hot key would skew its bucket, so each batch sends only that key's entries with the minimum and
maximum values there. The rest are deferred: they are salted evenly across buckets, and later take
their result from the entries that were sent.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallylake.functions.columns import or_zero
from tallylake.llm import arrays
from tallylake.llm.tiles import get_block_bytes

_MAX_ENTRIES_PER_HASH = 16
_HASH_BYTES = 8


class EntrySpec(NamedTuple):
    """Entry schema. Entries collide if their ``keys`` are equal; the first key is a 64-bit hash."""

    fields: np.dtype
    keys: tuple[str, ...]
    compared: tuple[str, ...] = ()


def find_shared_entries(
    df: DataFrame,
    spec: EntrySpec,
    finalise: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalise`` to the entries whose keys occur under more than one ``doc_id``.

    ``df`` is read twice and must have a deterministic row order. It has a binary ``entries``
    column, a ``doc_id``, and any other long columns to attach to each entry. None may be null.

    Each call to ``finalise`` receives all shared entries for a batch of rows. Each entry has
    ``kept_in``, the minimum ``doc_id`` for its keys, and ``is_uniform``, whether all entries with
    those keys agree on the ``compared`` fields.
    """
    passthrough_fields = [(name, "<i8") for name in df.drop("entries").columns]
    entry_dtype = np.dtype([*spec.fields.descr, *passthrough_fields, ("waits", "?")])
    result_dtype = np.dtype(
        [("entry", entry_dtype), ("kept_in", "<i8"), ("is_uniform", "?")]
    )
    batch_bytes = (
        max(get_block_bytes(df.sparkSession) // _HASH_BYTES, 1) * spec.fields.itemsize
    )
    num_buckets = (
        df.agg(or_zero(F.sum(octet_length("entries")))).first()[0] // batch_bytes + 1
    )

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            _coalesce_batches(batches, batch_bytes), first_batch_id
        ):
            entries = _unpack_entries(batch, spec.fields, entry_dtype)
            entries["waits"][_find_deferred_entries(entries, spec)] = True
            bucket_ids, packed = _pack_by_target(
                entries, _assign_buckets(entries, spec, num_buckets)
            )
            batch_ids = np.full(len(packed), batch_id)
            yield pa.record_batch(
                {"bucket": bucket_ids, "origin": batch_ids, "entries": packed}
            )

    def process_bucket(packed: pa.Table) -> pa.Table:
        entries, counts = arrays.unpack_records(
            packed["entries"].combine_chunks(), entry_dtype
        )
        indices, results = _resolve_bucket(entries, spec, result_dtype)
        source_rows, packed_results = _pack_by_target(
            results, arrays.repeat_indices(counts).take(indices)
        )
        return pa.table(
            {"origin": packed["origin"].take(source_rows), "entries": packed_results}
        )

    def finalise_batch(packed: pa.Table) -> pa.Table:
        results, _ = arrays.unpack_records(
            packed["entries"].combine_chunks(), result_dtype
        )
        return finalise(_resolve_deferred_entries(results, spec))

    return (
        df.mapInArrow(pack_by_bucket, "bucket long, origin long, entries binary")
        .groupBy("bucket")
        .applyInArrow(process_bucket, "origin long, entries binary")
        .groupBy("origin")
        .applyInArrow(finalise_batch, schema)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until their entries reach ``min_bytes``, to avoid small packed values."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch["entries"].nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _unpack_entries(
    batch: pa.RecordBatch, fields: np.dtype, entry_dtype: np.dtype
) -> np.ndarray:
    records, counts = arrays.unpack_records(batch["entries"], fields)
    entries = np.zeros(len(records), entry_dtype)
    for name in fields.names:
        entries[name] = records[name]
    for name in batch.drop_columns("entries").column_names:
        entries[name] = batch[name].to_numpy().repeat(counts)
    return entries


def _group_by_keys(
    entries: np.ndarray, spec: EntrySpec, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by key, keeping those whose hash occurs more than ``threshold`` times.

    Return the entry indices in group order, and the group bounds.
    """
    hashes = np.ascontiguousarray(entries[spec.keys[0]])
    order = np.argsort(hashes)
    bounds = arrays.run_bounds(hashes.take(order))
    frequent = np.flatnonzero(np.diff(bounds) > threshold)
    sizes = bounds[frequent + 1] - bounds[frequent]
    members = order.take(arrays.concat_ranges(bounds[frequent], sizes))
    bounds = arrays.sizes_to_bounds(sizes)
    for key in spec.keys[1:]:
        values = entries[key][members]
        groups = arrays.repeat_indices(np.diff(bounds))
        if (values != values[bounds[groups]]).any():
            order = np.lexsort([values, groups])
            members = members[order]
            bounds = np.union1d(bounds, arrays.run_bounds(values[order]))
    return members, bounds


def _find_deferred_entries(entries: np.ndarray, spec: EntrySpec) -> np.ndarray:
    """Return the indices of hot-key entries that cannot affect the result for their key."""
    hot_indices, bounds = _group_by_keys(entries, spec, _MAX_ENTRIES_PER_HASH)
    groups = arrays.repeat_indices(np.diff(bounds))
    is_deferred = np.ones(len(hot_indices), bool)
    for name in ("doc_id", *spec.compared):
        order = np.lexsort([entries[name][hot_indices], groups])
        is_deferred[order[bounds[:-1]]] = is_deferred[order[bounds[1:] - 1]] = False
    return hot_indices[is_deferred]


def _assign_buckets(
    entries: np.ndarray, spec: EntrySpec, num_buckets: int
) -> np.ndarray:
    hashes = entries[spec.keys[0]].astype(np.uint64)
    deferred = np.flatnonzero(entries["waits"])
    hashes[deferred] += deferred.view(np.uint64)
    return (arrays.mix64(hashes) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )


def _pack_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``targets`` and the packed records for each."""
    order = np.argsort(targets, kind="stable")
    bounds = arrays.run_bounds(targets.take(order))
    distinct_targets = targets[order[bounds[:-1]]].astype(np.int64)
    return distinct_targets, arrays.pack_records(records.take(order), bounds)


def _resolve_bucket(
    entries: np.ndarray, spec: EntrySpec, result_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and results for a bucket's shared entries, passing deferred ones through."""
    members, bounds = _group_by_keys(entries, spec, 1)

    def reduce_over_group(reducer: np.ufunc, name: str) -> np.ndarray:
        return reducer.reduceat(entries[name][members], bounds[:-1]).repeat(
            np.diff(bounds)
        )

    min_doc_id = np.zeros(len(entries), np.int64)
    is_uniform = np.ones(len(entries), bool)
    min_doc_id[members], output_mask = (
        reduce_over_group(np.minimum, "doc_id"),
        entries["waits"].copy(),
    )
    output_mask[members] |= min_doc_id[members] < reduce_over_group(
        np.maximum, "doc_id"
    )
    for name in spec.compared:
        is_uniform[members] &= reduce_over_group(np.minimum, name) == reduce_over_group(
            np.maximum, name
        )
    indices = np.flatnonzero(output_mask)
    results = np.empty(len(indices), result_dtype)
    for name, values in zip(result_dtype.names, (entries, min_doc_id, is_uniform)):
        results[name] = values.take(indices)
    return indices, results


def _resolve_deferred_entries(results: np.ndarray, spec: EntrySpec) -> pa.Table:
    """Return a batch's shared entries.

    A deferred entry takes the result for its keys, or is dropped if there is none.
    """
    entries = results["entry"]
    is_deferred = results["entry"]["waits"]
    sources = np.where(is_deferred, -1, np.arange(len(results)))
    members, bounds = _group_by_keys(entries, spec, 1)
    sources[members] = np.maximum.reduceat(sources[members], bounds[:-1]).repeat(
        np.diff(bounds)
    )
    indices = np.flatnonzero(sources >= 0)
    entry_columns = {
        name: entries[name][indices] for name in entries.dtype.names if name != "waits"
    }
    result_columns = {
        name: results[name][sources[indices]] for name in ("kept_in", "is_uniform")
    }
    return pa.table(entry_columns | result_columns)
