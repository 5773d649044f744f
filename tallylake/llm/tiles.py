"""Exact connected components of similar texts within tiles (groups that fit in one task)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, pmod, sequence, xxhash64

from tallylake.llm import arrays
from tallylake.llm.shingles import ShingleBags, JaccardSimilarity

# Target size of a block, in bytes of text. A tile consists of one or two blocks.
BLOCK_BYTES_CONF = "spark.tallylake.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_TEXT_OVERHEAD_BYTES = 2048


def get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))


def estimate_text_bytes(text_col: str) -> Column:
    """Estimate a text's size in a block. The fixed overhead also limits the texts per block."""
    return octet_length(text_col).cast("bigint") + _TEXT_OVERHEAD_BYTES


def assign_block_id(num_blocks: Column, group_col: str) -> Column:
    """Hash a ``node`` to a block, independently for each group it belongs to."""
    return pmod(xxhash64(group_col, "node"), num_blocks)


def all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)


def search_tiles(
    tiles: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``node, parent`` edges to the smallest node of each connected component in a tile."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            b[chunk]
            for b in batches
            for chunk in arrays.chunks(arrays.estimate_sizes(b["text"]))
        )
        for batch in arrays.rebatch_by_key(sub_batches, "tile"):
            bags = similarity.bags(batch["text"])
            node_ids = batch["node"].to_numpy()
            parents = node_ids.copy()
            for tile in arrays.bounds_to_slices(
                arrays.run_bounds(batch["tile"].to_numpy())
            ):
                parents[tile] = node_ids[tile][
                    _find_connected_components(bags.part(tile), similarity)
                ]
            yield pa.record_batch({"node": node_ids, "parent": parents}).filter(
                node_ids != parents
            )

    return (
        tiles.join(nodes, "node")
        .select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(search_partition, "node long, parent long")
    )


def _find_connected_components(
    bags: ShingleBags, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return, for each bag, the lowest index in its connected component of the similarity graph.

    Visited bags are dropped from the candidates, so near-duplicates take a single pass. Shingles
    unique to one bag are excluded, which prunes most other comparisons by weight alone.
    """
    _, shingle_ids, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    totals = bags.sums(bags.weights)
    shared_totals = bags.sums(bags.weights * is_shared)
    shingle_ids, weights, sizes = (
        shingle_ids[is_shared],
        bags.weights[is_shared],
        bags.sums(is_shared),
    )
    bounds = arrays.sizes_to_bounds(sizes)
    query_weights = np.zeros(len(doc_freqs), weights.dtype)

    def find_neighbours(query: int, candidates: np.ndarray) -> np.ndarray:
        min_overlap = similarity.least_overlap(totals[query], totals[candidates])
        can_match = (
            np.minimum(shared_totals[query], shared_totals[candidates]) >= min_overlap
        )
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        if not len(candidates):
            return candidates
        query_slice = slice(*bounds[query : query + 2])
        candidate_idx = arrays.concat_ranges(bounds[candidates], sizes[candidates])
        query_weights[shingle_ids[query_slice]] = weights[query_slice]
        overlap = np.minimum(
            query_weights.take(shingle_ids.take(candidate_idx)),
            weights.take(candidate_idx),
        )
        query_weights[shingle_ids[query_slice]] = 0
        return candidates[
            np.add.reduceat(overlap, arrays.sizes_to_bounds(sizes[candidates])[:-1])
            >= min_overlap
        ]

    roots = np.arange(len(totals))
    is_candidate = shared_totals >= similarity.least_overlap(totals, shared_totals)
    for root in np.flatnonzero(is_candidate):
        stack = [root] if is_candidate[root] else []
        is_candidate[root] = False
        while stack and len(candidates := np.flatnonzero(is_candidate)):
            neighbours = find_neighbours(stack.pop(), candidates)
            roots[neighbours], is_candidate[neighbours] = root, False
            stack += neighbours.tolist()
    return roots
