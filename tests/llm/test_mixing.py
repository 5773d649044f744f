import random
from collections import Counter

import numpy as np
import pytest

from tallylake.llm import mixing
from tallylake.llm.corpus import read_documents
from tallylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SCHEDULE_SCHEMA = "source string, progress double, weight double"


def compute_expected_targets(sizes: dict) -> dict:
    """Compute per-source targets for round-robin weights 1-3, redistributing any over the cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {source: weights[source] for source in weights.keys() - capped}


def assert_matches_mix_targets(rows: list[tuple], result: list[tuple]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(sizes)
    for (doc_id, text, source), actual in zip(rows, result, strict=True):
        size = len(split_words(text))
        assert actual[:4] == (
            doc_id,
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[4] in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += actual[4]
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_sample_corpus_mix_matches_targets(spark, sample_dir):
    result = mixing.source_mix(spark, sample_dir)
    rows = collect_sorted_rows(
        read_documents(spark, sample_dir), "doc_id", "text", "source"
    )
    assert_matches_mix_targets(rows, collect_sorted_rows(result))
    assert not uses_python_udf(result)


def test_mix_of_skewed_and_edge_case_sources_is_independent_of_partitioning(
    sliced_spark, cramped_spark, tmp_path
):
    rng = random.Random(6)
    sources = ["hot"] * 200 + [None, "", "é", "😀", "￿", "Z", *map(str, range(60))]
    rows = [(n, "w " * rng.randrange(40), rng.choice(sources)) for n in range(900)]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2000, None, "wordless"), (2**62, "long " * 20_000, "hot")]
    docs = documents(sliced_spark, rows, "source string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_sorted_rows(mixing.source_mix(sliced_spark, str(tmp_path)))
    assert_matches_mix_targets(rows, result)
    assert (
        collect_sorted_rows(mixing.source_mix(cramped_spark, str(tmp_path))) == result
    )


def test_curriculum_follows_weight_schedule(spark):
    rows = [(n, "one two", "abcd"[n % 4]) for n in range(8000)]
    points = [
        ("a", 0.0, 1.0),
        ("a", 1.0, 0.0),
        ("b", 0.5, 0.0),
        ("b", 0.75, 1.0),
        ("c", 0.3, 0.25),
    ]
    ignored = [
        ("d", 0.5, 0.0),
        ("a", None, 5.0),
        ("a", 0.5, -1.0),
        ("absent", 0.0, 9.0),
    ]
    schedule = literal_table(spark, points + ignored, SCHEDULE_SCHEMA)
    docs = documents(spark, rows, "source string")
    mixed = mixing.mix_sources(docs, schedule, "position", budget=0.9).toPandas()
    assert mixed.position.is_monotonic_increasing and set(mixed.source) == set("abc")

    midpoints = np.arange(20) / 20 + 0.025
    for source, source_rows in mixed.groupby("source"):
        weights = np.interp(
            midpoints, *zip(*(point[1:] for point in points if point[0] == source))
        )
        counts, _ = np.histogram(source_rows.position, bins=20, range=(0, 1))
        assert np.abs(counts - weights / 20 / 1.125 * 7200).max() <= 1


def test_upsampling_repeats_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "a b", "y"),
        (None, "c", None),
        (3, None, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, "source string"))
    mixed = mixing.mix_sources(
        docs, mixing.build_round_robin_schedule(docs), budget=9, max_epochs=2
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "text", "source")) == Counter(
        rows[:-1] * 2
    )
    assert mixed.columns == docs.columns and preserves_conflicting_columns(mixed)


def test_empty_table_produces_empty_mix(spark):
    empty = documents(spark, [], "source string")
    assert not mixing.mix_sources(
        empty, mixing.build_round_robin_schedule(empty)
    ).collect()
