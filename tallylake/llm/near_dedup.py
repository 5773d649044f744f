"""Near-duplicate detection using LSH banding on DartMinHash signatures of weighted shingles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tallylake.llm.clusters import Banding, with_clusters
from tallylake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    read_documents,
    sanitise_text,
)
from tallylake.llm.scratch import ScratchTables, saved
from tallylake.llm.shingles import JaccardSimilarity
from tallylake.llm.signatures import dart_min_hashes
from tallylake.llm.summaries import join_aggregate


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(
        shingle_words=5, threshold=0.8, weighted=True
    ),
    rows_per_band: int = 6,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id, checksum, class_id, class_size, kept`` for each row of ``docs``.

    Clusters are the connected components of the similarity graph. Every edge is verified against
    the full texts, ignoring case and whitespace. ``miss_rate`` is the false negative rate for pairs
    exactly at the threshold; it is much lower for more similar pairs.

    ``class_id`` is the cluster's minimum ``doc_id``. Exactly one row per cluster is marked
    ``kept``, even with duplicate rows: one with that id, or with a null id if all ids are null.
    Null, empty and blank texts form a single cluster, and a text shorter than a shingle only
    matches texts with the same words. Other columns are ignored, and empty input has no clusters.
    """
    banding = Banding.tuned(similarity.threshold, rows_per_band, miss_rate)
    indexed_docs = docs.select(
        *identity(),
        monotonically_increasing_id().alias("row"),
        sanitise_text().alias("text"),
    )
    with ScratchTables(docs.sparkSession, "near-copies") as scratch:
        clustered = with_clusters(
            indexed_docs, similarity, banding, dart_min_hashes, scratch
        )
        cluster_stats = clustered.groupBy("cluster").agg(
            F.min(struct(isnull("doc_id"), *IDENTITY_COLUMNS, "row")).alias("first"),
            count("*").alias("class_size"),
        )
        assignments = join_aggregate(clustered, cluster_stats, ["cluster"]).select(
            *IDENTITY_COLUMNS,
            col("first.doc_id").alias("class_id"),
            "class_size",
            (col("row") == col("first.row")).alias("kept"),
        )
        return saved(assignments, "classes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("checksum")
