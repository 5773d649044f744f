"""Cross-block similarity search for neighbourhoods too large for one task.

After the per-block search, most of such a neighbourhood belongs to one cluster, its core.
Neighbourhoods with the same core form a candidate group. Any missing cross-block edge must involve
an outlier, a text outside the core, so only outliers are compared against all blocks.

Texts that merely share a template are all outliers, and comparing them would have quadratic cost.
When there are many outliers, an exact bound first prunes those that cannot match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    struct,
    when,
    xxhash64,
)

from tallylake.functions.columns import or_zero, sum_where
from tallylake.llm import arrays
from tallylake.llm.scratch import ScratchTables
from tallylake.llm.shingles import JaccardSimilarity
from tallylake.llm.summaries import join_aggregate
from tallylake.llm.tiles import all_block_ids, get_block_bytes, assign_block_id

_MEMBER_COLUMNS = ("core", "cluster", "node", "load")

# Up to this many outlier blocks, comparing them all is cheaper than counting shingles to prune.
_FEW_BLOCKS = 8


def build_outlier_tiles(
    members: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchTables,
) -> DataFrame | None:
    """Return ``tile, node`` so that every remaining candidate pair of ``members`` shares a tile.

    Return None if there are no outliers left to compare.
    """
    block_bytes = get_block_bytes(members.sparkSession)
    groups = scratch.save(_build_candidate_groups(members))
    if (outlier_blocks := _max_outlier_blocks(groups, block_bytes)) > _FEW_BLOCKS:
        weighted = scratch.save(
            _with_max_partner_weight(groups, nodes, similarity, scratch)
        )
        groups = scratch.save(_filter_by_weight_bounds(weighted))
        outlier_blocks = _max_outlier_blocks(groups, block_bytes)
    return _pair_blocks(groups, block_bytes) if outlier_blocks else None


def _is_outlier() -> Column:
    return col("cluster") != col("core")


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    cores = (
        members.groupBy("leader", "cluster")
        .count()
        .groupBy("leader")
        .agg(F.max(struct("count", "cluster")).cluster.alias("core"))
    )
    return (
        join_aggregate(members, cores, ["leader"]).select(*_MEMBER_COLUMNS).distinct()
    )


def _count_blocks(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Count the outlier and core blocks in each group.

    The core always gets at least one block, so every outlier block has one to pair with.
    """
    return groups.groupBy("core").agg(
        ceil(sum_where(_is_outlier(), "load") / block_bytes).alias("stray_blocks"),
        (floor(sum_where(~_is_outlier(), "load") / block_bytes) + 1).alias(
            "core_blocks"
        ),
    )


def _max_outlier_blocks(groups: DataFrame, block_bytes: int) -> int:
    return (
        _count_blocks(groups, block_bytes)
        .agg(or_zero(F.max("stray_blocks")))
        .first()[0]
    )


def _pair_blocks(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing each outlier block with every other block in its group.

    Outlier blocks are numbered before core blocks.
    """
    outlier_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    own_block = when(_is_outlier(), assign_block_id(outlier_blocks, "core")).otherwise(
        outlier_blocks + assign_block_id(core_blocks, "core")
    )
    other_blocks = all_block_ids(
        when(_is_outlier(), outlier_blocks + core_blocks).otherwise(outlier_blocks)
    )
    tile = xxhash64("core", least(own_block, "other"), greatest(own_block, "other"))
    return (
        join_aggregate(
            groups,
            _count_blocks(groups, block_bytes).filter(outlier_blocks > 0),
            ["core"],
        )
        .withColumn("other", explode(other_blocks))
        .filter(col("other") != own_block)
        .select(tile.alias("tile"), "node")
    )


def _with_max_partner_weight(
    groups: DataFrame,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchTables,
) -> DataFrame:
    """Add each text's ``total`` weight and ``reach``, an upper bound on a matching text's weight.

    Texts in different clusters can overlap only in shingles that occur in more than one cluster.
    """

    def compute_shingle_bags(texts: pa.Array) -> list[pa.Array]:
        shingles, weights, bounds = similarity.bags(texts)
        return [
            arrays.struct_lists(bounds, shingle=shingles.view(np.int64), weight=weights)
        ]

    texts = groups.join(nodes.select("node", "text"), "node")
    schema = "bag array<struct<shingle long, weight int>>"
    bags = scratch.save(
        arrays.with_arrow_columns(
            texts, col("text"), schema, compute_shingle_bags
        ).drop("text")
    )
    exploded = bags.select(*_MEMBER_COLUMNS, inline("bag"))
    is_shared = (F.min("cluster") < F.max("cluster")).alias("is_shared")
    shared_shingles = (
        exploded.groupBy("core", "shingle").agg(is_shared).filter("is_shared")
    )
    total_weight = F.sum("weight")
    max_overlap = sum_where(col("is_shared"), "weight")
    max_partner_weight = (
        ceil(max_overlap * (1 + 1 / similarity.threshold)) - total_weight
    )
    return (
        join_aggregate(exploded, shared_shingles, ["core", "shingle"], "left")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(total_weight.alias("total"), max_partner_weight.alias("reach"))
    )


def _filter_by_weight_bounds(weighted: DataFrame) -> DataFrame:
    """Keep a text if it and some text in its group are each within the other's weight bound."""
    partners = weighted.select("core", col("total").alias("limit"), "reach")
    probes = weighted.select("core", col("reach").alias("limit"))
    weight_window = Window.partitionBy("core").orderBy("limit")
    max_bounds = (
        partners.unionByName(probes, allowMissingColumns=True)
        .groupBy("core", "limit")
        .agg(F.max("reach").alias("reach"))
        .select("core", "limit", F.max("reach").over(weight_window))
        .toDF("core", "reach", "best_reach")
    )
    joined = join_aggregate(weighted, max_bounds, ["core", "reach"])
    return joined.filter(col("best_reach") >= col("total")).select(*_MEMBER_COLUMNS)
