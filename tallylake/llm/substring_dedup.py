"""Substring deduplication: remove text that already appears in an earlier document.

Paragraphs are bucketed with MinHash LSH, with the number of bands tuned to the target recall.
Candidates are verified by exact Jaccard similarity and clustered by connected components, and each
cluster is kept only in its first document. ``line_runs`` applies LSH to passages that span several
lines, however short. Paragraph similarity misses a passage pasted into the middle of a paragraph,
so ``passages`` adds exact substring matches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch
from tallylake.llm.clusters import Banding, with_clusters
from tallylake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    read_documents,
    sanitise_text,
    join_decisions,
)
from tallylake.llm.line_runs import (
    RUNS_SCHEMA,
    compute_run_bands,
    find_colliding_runs,
    find_duplicate_runs,
)
from tallylake.llm.passages import (
    find_duplicate_passages,
    find_shared_spans,
    extract_spans,
    find_unresolved_spans,
)
from tallylake.llm.scratch import ScratchTables, saved
from tallylake.llm.shingles import JaccardSimilarity, RollingWordHasher
from tallylake.llm.signatures import min_hashes
from tallylake.llm.summaries import join_aggregate


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    similarity: JaccardSimilarity = JaccardSimilarity(shingle_words=5, threshold=0.8),
    rows_per_band: int = 5,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Deduplicate ``text``, adding or replacing ``cleaned``, the ``removed`` spans and ``kept_in``.

    A paragraph (one line) of at least ``min_words`` words is removed with its line feed if its
    cluster includes a document with a lower ``doc_id``. So is any sequence of that many words that
    also appears in such a document. Shorter lines are combined with their neighbours until they
    reach ``min_words``, and are removed together if such a document has a similar line or run of
    lines. Case and whitespace are ignored. Spans are end-exclusive code point offsets, and
    ``kept_in`` lists the documents in which the removed text first occurs.

    Shorter duplicates are kept, as are duplicates within one document or among rows with the same
    id. Rows with a null id are excluded from matching. A null text is cleaned to an empty string.
    Texts are searched in full regardless of length. All rows and other columns are preserved, and
    an empty input produces an empty output.
    """
    spark = docs.sparkSession
    banding = Banding.tuned(similarity.threshold, rows_per_band, miss_rate)
    valid_docs = docs.select(*identity(), sanitise_text().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    with ScratchTables(spark, "repeats") as scratch:
        with ScratchTables(spark, "sketches") as step_scratch:
            sketches = step_scratch.save(
                _compute_sketches(valid_docs, min_words, similarity, banding)
            )
            shared_spans = scratch.save(
                find_shared_spans(sketches.filter(col("stretches").isNotNull()))
            )
            runs, unresolved_spans = find_colliding_runs(
                sketches
            ), find_unresolved_spans(shared_spans)
            candidates = scratch.save(
                runs.join(unresolved_spans, list(IDENTITY_COLUMNS), "full")
            )
        candidates = scratch.save(valid_docs.join(candidates, list(IDENTITY_COLUMNS)))
        with ScratchTables(spark, "paragraphs") as step_scratch:
            # A paragraph is a one-line run, so only documents with colliding runs can share a cluster.
            colliding_docs = candidates.filter(col("runs").isNotNull())
            paragraphs = _find_duplicate_paragraphs(
                colliding_docs, min_words, similarity, banding, step_scratch
            )
            runs = find_duplicate_runs(
                colliding_docs, min_words, similarity, step_scratch
            )
            duplicate_lines = scratch.save(paragraphs.union(runs))
        unresolved_docs = candidates.filter(col("stretches").isNotNull())
        removals = saved(
            find_duplicate_passages(shared_spans, unresolved_docs, min_words, scratch)
            .withColumn("is_line", lit(False))
            .unionByName(duplicate_lines.withColumn("is_line", lit(True)))
            .groupBy(*IDENTITY_COLUMNS)
            .agg(
                collect_set(struct("is_line", "start", "end")).alias("removed"),
                sort_array(collect_set("kept_in")).alias("kept_in"),
            ),
            "cuts",
        )
    # Only texts with spans to remove need to be serialised from the JVM to Python.
    result = arrays.with_arrow_columns(
        join_decisions(docs, removals, "left").withColumn(
            "kept_in", coalesce("kept_in", array())
        ),
        struct(when(col("removed").isNotNull(), sanitise_text()), "removed"),
        "cleaned string, removed array<struct<start int, end int>>",
        lambda batch: _remove_spans(*batch.flatten()),
    )
    has_removals = size("removed") > 0
    return result.withColumn(
        "cleaned", when(has_removals, col("cleaned")).otherwise(sanitise_text())
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text with its removed spans and removal counts."""
    span_lengths = transform("removed", lambda span: span.end - span.start)
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("removed").cast("bigint").alias("n_removed"),
        aggregate(span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        "removed",
        "kept_in",
        "cleaned",
    )


def _compute_sketches(
    docs: DataFrame, min_words: int, similarity: JaccardSimilarity, banding: Banding
) -> DataFrame:
    """Return one row per ``run`` of lines, with each text's spans (``stretches``) on its first row.

    Runs and spans share one tokenisation pass. A text with too few words for a run has no spans.
    """

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        texts = TextBatch(texts)
        hasher = RollingWordHasher(texts)
        runs = compute_run_bands(texts, hasher, min_words, similarity, banding)
        return [runs, extract_spans(hasher, min_words)]

    first_row_spans = when(col("number") == 0, col("stretches")).alias("stretches")
    return (
        arrays.with_arrow_columns(
            docs, col("text"), f"{RUNS_SCHEMA}, stretches binary", sketch_batch
        )
        .select(
            *IDENTITY_COLUMNS, "stretches", posexplode("runs").alias("number", "lines")
        )
        .select(
            *IDENTITY_COLUMNS,
            "lines.*",
            first_row_spans,
            monotonically_increasing_id().alias("run"),
        )
    )


def _find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int,
    similarity: JaccardSimilarity,
    banding: Banding,
    scratch: ScratchTables,
) -> DataFrame:
    """Return duplicate paragraphs as ``doc_id, checksum, start, end, kept_in``, using line offsets."""
    lines = docs.select(
        *IDENTITY_COLUMNS, posexplode(split("text", "\n")).alias("start", "text")
    )
    paragraphs = lines.filter(
        col("text").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}+\S")
    )
    clustered = with_clusters(paragraphs, similarity, banding, min_hashes, scratch)
    canonical_docs = clustered.groupBy("cluster").agg(F.min("doc_id").alias("kept_in"))
    return (
        join_aggregate(clustered, canonical_docs, ["cluster"])
        .filter(col("doc_id") > col("kept_in"))
        .select(*IDENTITY_COLUMNS, "start", (col("start") + 1).alias("end"), "kept_in")
    )


def _remove_spans(texts: pa.Array, removals: pa.Array) -> list[pa.Array]:
    """Remove the given line and word ranges, returning the cleaned texts and the merged spans."""
    texts = TextBatch(texts)
    is_line, range_starts, range_ends = (
        np.asarray(field) for field in removals.flatten().flatten()
    )
    text_indices = arrays.repeat_indices(
        pc.list_value_length(removals).fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    for (starts, ends, bounds), mask in (
        (texts.lines(), is_line),
        (texts.words(), ~is_line),
    ):
        base_offsets = bounds[text_indices[mask]]
        np.add.at(coverage_deltas, starts[base_offsets + range_starts[mask]], 1)
        np.add.at(coverage_deltas, ends[base_offsets + range_ends[mask] - 1], -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    starts, ends = texts.runs(is_removed)
    text_indices = texts.owners(starts)
    bounds = np.searchsorted(starts, texts.bounds)
    cleaned_bounds = texts.bounds - arrays.sizes_to_bounds(ends - starts)[bounds]
    return [
        arrays.binary_array(texts.data[~is_removed], cleaned_bounds).cast(pa.string()),
        arrays.struct_lists(
            bounds,
            start=texts.offsets(starts, text_indices),
            end=texts.offsets(ends, text_indices),
        ),
    ]
