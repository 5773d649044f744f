"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a path converges in a number of iterations roughly logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallylake.llm.scratch import ScratchTables
from tallylake.llm.summaries import join_aggregate


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each node to the minimum node in its component, given edges with ``node > parent``.

    The minimum node has no row of its own.
    """
    edges = scratch.save(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    is_inner = (F.max("has_parent") > 0) & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_aggregate(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    reparented = join_aggregate(edges, min_parents, ["node"]).select(child, "least")
    return reparented.toDF("node", "parent").distinct()
