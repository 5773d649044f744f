"""Near-duplicate detection for passages that span multiple lines.

A run is the shortest window of whole lines, starting at a given line, that meets the minimum word
count. One extra run extends to the end of the text so that every line is covered. MinHash LSH finds
runs that collide across documents, and these candidates are verified by exact Jaccard similarity.

Runs are not clustered. Adjacent runs overlap heavily, so transitive matches would spread from a
duplicate passage into the unique text around it. A run must directly match one in an earlier document.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_set,
    explode,
    inline,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.columns import sum_where
from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch
from tallylake.llm.clusters import Banding
from tallylake.llm.collisions import EntrySpec, find_shared_entries
from tallylake.llm.corpus import IDENTITY_COLUMNS
from tallylake.llm.scratch import ScratchTables
from tallylake.llm.shingles import ShingleBags, JaccardSimilarity, RollingWordHasher
from tallylake.llm.signatures import compute_span_min_hashes
from tallylake.llm.summaries import join_aggregate
from tallylake.llm.tiles import (
    all_block_ids,
    get_block_bytes,
    estimate_text_bytes,
    assign_block_id,
)

RUNS_SCHEMA = "runs array<struct<start int, end int, bands binary>>"
_BAND_ENTRY_SPEC = EntrySpec(np.dtype([("band", "<i8")]), keys=("band",))

# Signatures are computed in chunks that fit the CPU cache. A per-run overhead caps the runs per chunk.
_WORDS_PER_CHUNK = 1 << 15
_WORDS_PER_RUN = 8


def find_colliding_runs(runs: DataFrame) -> DataFrame:
    """Return the documents that share an LSH band with another, with their colliding ``runs``.

    Expects one row per run from ``compute_run_bands``, identified by ``run``. Each output run has
    ``start``, ``end`` and ``leaders``: the minimum ``doc_id`` of each shared band.
    """

    def collect_leaders(bands: pa.Table) -> pa.Table:
        run_leaders = bands.group_by("run", use_threads=False).aggregate(
            [("kept_in", "distinct")]
        )
        return run_leaders.rename_columns({"kept_in_distinct": "leaders"})

    bands = runs.select("run", "doc_id", col("bands").alias("entries"))
    run_leaders = find_shared_entries(
        bands, _BAND_ENTRY_SPEC, collect_leaders, "run long, leaders array<long>"
    )
    return (
        runs.join(run_leaders, "run")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set(struct("start", "end", "leaders")).alias("runs"))
    )


def find_duplicate_runs(
    colliding_docs: DataFrame,
    min_words: int,
    similarity: JaccardSimilarity,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``doc_id, checksum, start, end, kept_in`` for runs matching one with a lower ``doc_id``.

    Identical runs are deduplicated first. Most others match a run in their leader, the earliest
    document in the band. Only the unmatched runs are compared with all runs that share that leader.
    """
    text = array_join(
        F.slice("lines", col("start") + 1, col("end") - col("start")), "\n"
    )
    runs = scratch.save(
        colliding_docs.withColumn("lines", split("text", "\n"))
        .select(*IDENTITY_COLUMNS, "lines", inline("runs"))
        .select(*IDENTITY_COLUMNS, "start", "end", "leaders", text.alias("text"))
        .withColumns({"node": xxhash64("text"), "load": estimate_text_bytes("text")})
    )
    min_doc_id = F.min("doc_id").alias("doc_id")
    nodes = scratch.save(runs.groupBy("node", "text").agg(min_doc_id))
    members = runs.withColumn("leader", explode("leaders")).groupBy(
        "leader", "node", "load"
    )
    members = scratch.save(members.agg(min_doc_id))
    leader_runs = members.filter("doc_id = leader")
    non_leader_runs = members.filter("doc_id > leader")

    matches = scratch.save(
        _search_tiles(
            _build_tiles(non_leader_runs, leader_runs), nodes, min_words, similarity
        )
    )
    matched_keys = matches.withColumnRenamed("kept_in", "leader")
    unmatched_runs = non_leader_runs.join(matched_keys, ["leader", "node"], "left_anti")
    earliest_matches = (
        matches.union(
            _search_tiles(
                _build_tiles(unmatched_runs, non_leader_runs),
                nodes,
                min_words,
                similarity,
            )
        )
        .union(nodes.select("node", "doc_id"))
        .groupBy("node")
        .agg(F.min("kept_in").alias("kept_in"))
    )
    return (
        join_aggregate(runs, earliest_matches, ["node"])
        .filter(col("doc_id") > col("kept_in"))
        .select(*IDENTITY_COLUMNS, "start", "end", "kept_in")
    )


def compute_run_bands(
    texts: TextBatch,
    words: RollingWordHasher,
    min_words: int,
    similarity: JaccardSimilarity,
    banding: Banding,
) -> pa.Array:
    """Return each text's line runs and their LSH band keys, matching ``RUNS_SCHEMA``."""
    line_starts, _, line_bounds = texts.lines()
    word_offsets = np.append(
        np.searchsorted(words.starts, line_starts), len(words.starts)
    )
    text_indices = arrays.repeat_indices(np.diff(line_bounds))

    starts = np.flatnonzero(np.diff(word_offsets))
    starts = starts[
        word_offsets[starts] + min_words <= words.bounds[text_indices[starts] + 1]
    ]
    ends = np.searchsorted(word_offsets, word_offsets[starts] + min_words)
    last_runs = arrays.run_bounds(text_indices[starts])[1:] - 1
    text_ends = np.searchsorted(
        word_offsets, words.bounds[text_indices[starts[last_runs]] + 1]
    )
    has_remainder = ends[last_runs] < text_ends
    last_runs = last_runs[has_remainder]
    text_ends = text_ends[has_remainder]
    starts = np.insert(starts, last_runs, starts[last_runs])
    ends = np.insert(ends, last_runs, text_ends)

    run_offsets = word_offsets[starts]
    sizes = word_offsets[ends] - word_offsets[starts]
    keys = np.empty((len(starts), banding.bands), np.int64)
    for chunk in arrays.chunks(
        np.diff(run_offsets, append=word_offsets[-1]) + _WORDS_PER_RUN, _WORDS_PER_CHUNK
    ):
        spans = similarity.spans_of_runs(words, run_offsets[chunk], sizes[chunk])
        signatures = compute_span_min_hashes(*spans, banding.bands * banding.rows)
        keys[chunk] = (
            banding.keys(signatures).values.to_numpy().reshape(-1, banding.bands)
        )
    first_lines = line_bounds[text_indices[starts]]
    return arrays.struct_lists(
        np.searchsorted(starts, line_bounds),
        start=(starts - first_lines).astype(np.int32),
        end=(ends - first_lines).astype(np.int32),
        bands=arrays.pack_records(
            keys.reshape(-1), np.arange(len(starts) + 1) * banding.bands
        ),
    )


def _build_tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each query block with each candidate block per leader; return ``tile, node, is_asked``."""
    is_query = col("is_asked")
    tagged_runs = queries.withColumn("is_asked", lit(True)).unionByName(
        candidates.withColumn("is_asked", lit(False))
    )
    query_id = when(is_query, col("doc_id"))
    candidate_id = when(~is_query, col("doc_id"))
    block_counts = tagged_runs.groupBy("leader").agg(
        ceil(
            sum_where(is_query, "load") / get_block_bytes(tagged_runs.sparkSession)
        ).alias("asked"),
        ceil(
            sum_where(~is_query, "load") / get_block_bytes(tagged_runs.sparkSession)
        ).alias("offered"),
        (F.min(candidate_id) < F.max(query_id)).alias("may_match"),
    )
    block_id = assign_block_id(
        when(is_query, col("asked")).otherwise(col("offered")), "leader"
    )
    other_block_ids = all_block_ids(
        when(is_query, col("offered")).otherwise(col("asked"))
    )
    block_pair = when(is_query, array(block_id, "other")).otherwise(
        array("other", block_id)
    )
    return (
        join_aggregate(tagged_runs, block_counts.filter("may_match"), ["leader"])
        .withColumn("other", explode(other_block_ids))
        .select(xxhash64("leader", block_pair).alias("tile"), "node", "is_asked")
    )


def _search_tiles(
    tiles: DataFrame, nodes: DataFrame, min_words: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``node, kept_in``: per tile, the lowest earlier ``doc_id`` matching each query run."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[chunk]
            for b in batches
            for chunk in arrays.chunks(arrays.estimate_sizes(b["text"]))
        )
        for batch in arrays.rebatch_by_key(chunks, "tile"):
            doc_ids = batch["doc_id"].to_numpy()
            is_query = np.asarray(batch["is_asked"])
            runs = _RunShingles.of(TextBatch(batch["text"]), min_words, similarity)
            match_ids = doc_ids.copy()
            for tile in arrays.bounds_to_slices(
                arrays.run_bounds(batch["tile"].to_numpy())
            ):
                match_ids[tile] = _find_min_matching_ids(
                    doc_ids[tile], is_query[tile], runs.part(tile), similarity
                )
            yield pa.record_batch({"node": batch["node"], "kept_in": match_ids}).filter(
                match_ids < doc_ids
            )

    return (
        tiles.join(nodes, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(search_partition, "node long, kept_in long")
    )


class _RunShingles(NamedTuple):
    """Shingles for a batch of runs, plus the subsets overlapping each run's first and last lines.

    A run ``is_padded`` if it is a full paragraph followed by the short remainder of its text.
    """

    bags: ShingleBags
    heads: ShingleBags
    tails: ShingleBags
    is_paragraph: np.ndarray
    is_padded: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBatch, min_words: int, similarity: JaccardSimilarity
    ) -> Self:
        words, (line_starts, line_ends, bounds) = (
            RollingWordHasher(texts),
            texts.lines(),
        )
        starts, ends = words.bounds[:-1], words.bounds[1:]
        first_line_ends = np.searchsorted(words.starts, line_ends[bounds[:-1]])
        last_line_starts = np.searchsorted(words.starts, line_starts[bounds[1:] - 1])
        overlap = similarity.shingle_words - 1
        is_paragraph = first_line_ends == ends
        head_ends = np.minimum(first_line_ends + overlap, ends)
        tail_starts = np.maximum(last_line_starts - overlap, starts)
        spans = (starts, ends), (starts, head_ends), (tail_starts, ends)
        bags = (
            similarity.bags_of_runs(words, start, end - start) for start, end in spans
        )
        return cls(
            *bags, is_paragraph, ~is_paragraph & (first_line_ends - starts >= min_words)
        )

    def part(self, run_slice: slice) -> Self:
        bags = (
            shingle_bags.part(run_slice)
            for shingle_bags in (self.bags, self.heads, self.tails)
        )
        return _RunShingles(
            *bags, self.is_paragraph[run_slice], self.is_padded[run_slice]
        )


def _find_min_matching_ids(
    doc_ids: np.ndarray,
    is_query: np.ndarray,
    runs: _RunShingles,
    similarity: JaccardSimilarity,
) -> np.ndarray:
    """Copy the sorted ``doc_ids``, replacing each query's id with that of its earliest prior match.

    A match must share a shingle with both the query's first and last lines; otherwise a new heading
    would be removed along with the duplicate below it. A paragraph is compared with an earlier one
    without its padding, which is too short to remove as a duplicate. Runs with too little overlap
    with the other side as a whole are pruned before pairwise comparison.
    """
    bags, heads, tails, is_paragraph, is_padded = runs

    def get_shingle_set(shingle_bags: ShingleBags, run: int) -> set[int]:
        return set(
            shingle_bags.shingles[
                shingle_bags.bounds[run] : shingle_bags.bounds[run + 1]
            ].tolist()
        )

    unique_shingles, inverse = np.unique(bags.shingles, return_inverse=True)
    shingle_docs = doc_ids.repeat(bags.sizes)
    in_query = is_query.repeat(bags.sizes)
    min_candidate_id = np.full(len(unique_shingles), doc_ids[-1])
    max_query_id = np.full(len(unique_shingles), doc_ids[0])
    np.minimum.at(min_candidate_id, inverse[~in_query], shingle_docs[~in_query])
    np.maximum.at(max_query_id, inverse[in_query], shingle_docs[in_query])
    max_overlap = bags.sums(
        np.where(
            in_query,
            min_candidate_id[inverse] < shingle_docs,
            max_query_id[inverse] > shingle_docs,
        )
    )
    is_eligible = max_overlap >= similarity.least_overlap(bags.sizes, max_overlap)
    for boundary in (heads, tails):
        candidate_ids = min_candidate_id[
            np.searchsorted(unique_shingles, boundary.shingles)
        ]
        is_eligible &= ~is_query | (
            np.minimum.reduceat(candidate_ids, boundary.bounds[:-1]) < doc_ids
        )

    eligible_candidates = np.flatnonzero(is_eligible & ~is_query)
    match_ids = doc_ids.copy()
    sizes = bags.sizes
    num_earlier = np.searchsorted(doc_ids[eligible_candidates], doc_ids)
    get_cached_set = cache(lambda run: get_shingle_set(bags, run))
    for query in np.flatnonzero(is_eligible & is_query):
        candidates = eligible_candidates[: num_earlier[query]]
        min_overlaps = similarity.least_overlap(sizes[query], sizes[candidates])
        may_match = (
            np.minimum(max_overlap[query], max_overlap[candidates]) >= min_overlaps
        )
        if is_paragraph[query]:
            may_match &= ~is_padded[candidates]
        query_set, head, tail = (
            get_shingle_set(shingle_bags, query)
            for shingle_bags in (bags, heads, tails)
        )
        for candidate, min_overlap in zip(
            candidates[may_match], min_overlaps[may_match]
        ):
            candidate_set = get_cached_set(candidate)
            if (
                not (head.isdisjoint(candidate_set) or tail.isdisjoint(candidate_set))
                and len(query_set & candidate_set) >= min_overlap
            ):
                match_ids[query] = doc_ids[candidate]
                break
    return match_ids
