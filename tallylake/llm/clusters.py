"""Near-duplicate clustering using LSH banding with exact similarity verification.

Candidate pairs are never materialised. Identical texts are deduplicated first. The lowest node id
in an LSH bucket is its leader, and all buckets with the same leader form a neighbourhood. A task
receives a neighbourhood's texts, finds those connected by verified similarity, and returns one edge
per text.

A neighbourhood too large for one task is split into blocks, with its most representative text
replicated to each, and ``crowds`` then finds the edges between blocks. No bucket is capped and no
candidate is dropped.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallylake.llm import arrays
from tallylake.llm.components import connected_components
from tallylake.llm.crowds import build_outlier_tiles
from tallylake.llm.scratch import ScratchTables
from tallylake.llm.shingles import ShingleBags, JaccardSimilarity
from tallylake.llm.summaries import join_aggregate
from tallylake.llm.tiles import (
    all_block_ids,
    get_block_bytes,
    estimate_text_bytes,
    assign_block_id,
    search_tiles,
)


class Banding(NamedTuple):
    """LSH parameters. Two texts are candidates if their signatures match in all ``rows`` of a band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, rows: int, miss_rate: float) -> Self:
        """Choose the fewest bands with a false negative rate within ``miss_rate`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < miss_rate < 1 and rows > 0):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, rows above 0"
            )
        band_miss_rate = max(1 - threshold**rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate, band_miss_rate)), rows)

    def keys(self, signatures: np.ndarray) -> pa.Array:
        keys = (
            arrays.mix64(signatures).reshape(-1, self.rows).sum(axis=1).view(np.int64)
        )
        return arrays.list_array(keys, np.arange(len(signatures) + 1) * self.bands)


def with_clusters(
    rows: DataFrame,
    similarity: JaccardSimilarity,
    banding: Banding,
    signature_fn: Callable[[ShingleBags, int], np.ndarray],
    scratch: ScratchTables,
) -> DataFrame:
    """Replace ``text`` with ``cluster``, the row's connected component in the similarity graph.

    ``signature_fn`` computes a signature of the requested length for each bag of shingles.
    """

    def compute_band_keys(texts: pa.Array) -> list[pa.Array]:
        return [
            banding.keys(
                signature_fn(similarity.bags(texts), banding.bands * banding.rows)
            )
        ]

    nodes = scratch.save(
        arrays.with_arrow_columns(
            rows, col("text"), "bands array<long>", compute_band_keys
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "digest": substring(unhex(sha2("text", 256)), 1, 16),
                "load": estimate_text_bytes("text"),
            }
        )
    )
    distinct_nodes = nodes.groupBy("digest").agg(F.min("node").alias("node"))
    members = scratch.save(
        _build_neighbourhoods(nodes.join(distinct_nodes, "node", "left_semi"))
    )
    # Texts are joined up to three times, so first filter out those with no LSH collision.
    texts = scratch.save(
        nodes.select("node", "text").join(members, "node", "left_semi")
    )
    edges = connected_components(
        search_tiles(_assign_blocks(members), texts, similarity), scratch
    )
    multi_block_members = _assign_cluster_labels(
        members.filter(col("blocks") > 1), edges
    )
    if tiles := build_outlier_tiles(multi_block_members, texts, similarity, scratch):
        edges = connected_components(
            edges.union(search_tiles(tiles, texts, similarity)), scratch
        )
    labelled = join_aggregate(
        nodes.drop("node"), _assign_cluster_labels(distinct_nodes, edges), ["digest"]
    )
    return labelled.select(*rows.drop("text").columns, "cluster")


def _assign_cluster_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return nodes.join(edges, "node", "left").withColumn(
        "cluster", coalesce("parent", "node")
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``leader, node, load, blocks, hub`` for texts that share an LSH bucket with another.

    The hub is the member with the most collisions, typically the original among many variants.
    """
    bands = nodes.select("node", "load", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    members = (
        join_aggregate(bands, buckets.filter(col("size") > 1), ["band"])
        .withColumn("collisions", F.sum("size").over(Window.partitionBy("node")))
        .select("leader", "node", "load", "collisions")
        .distinct()
    )
    neighbourhood_stats = members.groupBy("leader").agg(
        ceil(F.sum("load") / get_block_bytes(nodes.sparkSession)).alias("blocks"),
        F.max(struct("collisions", "node")).node.alias("hub"),
    )
    return join_aggregate(members, neighbourhood_stats, ["leader"]).drop("collisions")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return ``tile, node``, with each member in one neighbourhood block and the hub in all."""
    num_blocks = col("blocks")
    own_block = when(
        col("node") != col("hub"), array(assign_block_id(num_blocks, "leader"))
    )
    assigned = members.withColumn(
        "block", explode(own_block.otherwise(all_block_ids(num_blocks)))
    )
    return assigned.select(xxhash64("leader", "block").alias("tile"), "node")
