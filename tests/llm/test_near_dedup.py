import random

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import clusters, crowds, near_dedup, signatures
from tallylake.llm.clusters import Banding, with_clusters
from tallylake.llm.components import connected_components
from tallylake.llm.corpus import filter_kept_documents, read_documents
from tallylake.llm.scratch import ScratchTables
from tallylake.llm.shingles import JaccardSimilarity
from tallylake.llm.tiles import search_tiles
from tallylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    jaccard,
    generate_words,
    count_shingles,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def cluster_by_brute_force(texts: list) -> list[tuple]:
    bags = [count_shingles(text, weighted=True) for text in texts]
    labels = find_connected_components(
        bags, lambda a, b: not a.keys().isdisjoint(b) and jaccard(a, b) >= 0.8
    )
    return [
        (n, label, labels.count(label), n == label) for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "sign, weighted",
    [(signatures.dart_min_hashes, True), (signatures.min_hashes, False)],
)
def test_signature_match_rate_approximates_jaccard_similarity(sign, weighted):
    base = generate_words(1, 9000)
    phrase = generate_words(2, 12)
    pairs = [
        (base, replace_random_words(base, 200, 1)),
        (base[:60], base[:200]),
        (phrase * 9, phrase * 3),
        (base[:5], base[:6]),
        (base[:80], base[100:180]),
    ]
    texts = [" ".join(words) for pair in pairs for words in pair]
    similarity = JaccardSimilarity(weighted=weighted)
    minhashes = sign(similarity.bags(pa.array(texts)), 3000)
    for i in range(0, len(texts), 2):
        expected = jaccard(
            *(count_shingles(text, weighted) for text in texts[i : i + 2])
        )
        assert np.mean(minhashes[i] == minhashes[i + 1]) == pytest.approx(
            expected, abs=0.03
        )
    assert (sign(similarity.bags(pa.array(texts[3:4])), 3000) == minhashes[3]).all()


def test_banding_uses_fewest_bands_that_meet_target_recall():
    bands, rows = Banding.tuned(0.8, 6, miss_rate=1e-4)
    assert (1 - 0.8**rows) ** bands <= 1e-4 < (1 - 0.8**rows) ** (bands - 1)
    assert Banding.tuned(1.0, 6, 1e-4).bands == 1


def test_connected_components_map_chains_and_hubs_to_smallest_node(spark):
    chain = random.Random(8).sample(range(1000, 1200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300)),
        (2001, 2000),
        (2001, 2000),
    ]
    edges = literal_table(
        spark, [sorted(pair)[::-1] for pair in pairs], "node long, parent long"
    )
    with ScratchTables(spark, "test") as scratch:
        assert dict(connected_components(edges, scratch).collect()) == {
            **dict.fromkeys([*range(1, 300), 500], 0),
            **dict.fromkeys(range(1001, 1200), 1000),
            2001: 2000,
        }


@pytest.mark.parametrize(
    "session, few_blocks", [("spark", 8), ("cramped_spark", 0), ("cramped_spark", 999)]
)
def test_clusters_match_brute_force_with_hot_buckets(
    request, monkeypatch, session, few_blocks
):
    monkeypatch.setattr(crowds, "_FEW_BLOCKS", few_blocks)
    rng = random.Random(9)
    base = generate_words(3, 150)
    template = generate_words(4, 100)
    variants = [
        replace_random_words(base, rng.randint(1, 5), seed) for seed in range(70)
    ]
    templated = [
        template + generate_words(100 + seed // 2, 18) + [str(seed)]
        for seed in range(50)
    ]
    windows = [generate_words(5, 400)[step * 9 :][:100] for step in range(25)]
    at_threshold = [
        generate_words(6, 14),
        generate_words(6, 12),
        generate_words(7, 14),
        generate_words(7, 11),
    ]
    repeats = [
        generate_words(8, 10) * 10,
        generate_words(8, 10) * 9,
        generate_words(8, 10) * 3,
    ]
    texts = [
        " ".join(words)
        for words in (*variants, *templated, *windows, *at_threshold, *repeats)
    ]
    texts += [*EDGE_CASE_TEXTS, *[texts[0].replace(" ", "\n")] * 80, "X"]
    rng.shuffle(texts)
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    result = near_dedup.find_near_duplicates(docs)
    assert collect_sorted_rows(result.drop("checksum")) == cluster_by_brute_force(texts)


def test_clusters_match_brute_force_when_all_texts_share_one_bucket(cramped_spark):
    base = generate_words(12, 150)
    template = generate_words(13, 100)
    texts = [
        " ".join(replace_random_words(base, 2 + seed % 3, seed)) for seed in range(60)
    ]
    texts += [
        " ".join(template + generate_words(seed, 11 + seed % 20)) for seed in range(60)
    ]
    docs = documents(cramped_spark, enumerate(texts))

    def make_zero_signatures(bags, length):
        return np.zeros((len(bags.sizes), length), np.uint64)

    with ScratchTables(cramped_spark, "test") as scratch:
        result = with_clusters(
            docs,
            JaccardSimilarity(weighted=True),
            Banding(1, 1),
            make_zero_signatures,
            scratch,
        )
        cluster_ids = [cluster for _, cluster in collect_sorted_rows(result)]
    expected = [label for _, label, _, _ in cluster_by_brute_force(texts)]
    assert (
        list(map(cluster_ids.index, cluster_ids)) == expected
        and 20 < len(set(expected)) < 110
    )


def test_texts_sharing_only_a_template_produce_no_outlier_tiles(cramped_spark):
    rows = [
        (n, " ".join(generate_words(0, 100) + generate_words(n, 20)), n, n, 0, 3000)
        for n in range(1, 80)
    ]
    members = documents(
        cramped_spark, rows, "node long, cluster long, leader long, load long"
    )
    with ScratchTables(cramped_spark, "test") as scratch:
        assert (
            crowds.build_outlier_tiles(members, members, JaccardSimilarity(), scratch)
            is None
        )


def test_search_skips_texts_without_lsh_collisions(spark, monkeypatch):
    searched = []

    def search_tiles_spy(tiles, texts, similarity):
        searched.extend(collect_sorted_rows(texts, "text"))
        return search_tiles(tiles, texts, similarity)

    monkeypatch.setattr(clusters, "search_tiles", search_tiles_spy)
    texts = [" ".join(generate_words(seed, 40)) for seed in range(20)] + [
        " ".join(generate_words(0, 41))
    ]
    near_dedup.find_near_duplicates(documents(spark, enumerate(texts)))
    assert searched == [(texts[0],), (texts[-1],)]


def test_keeps_one_row_per_cluster_without_truncating_long_texts(spark):
    head = generate_words(10, 60_000)
    tail = generate_words(11, 60_000)
    texts = [
        " ".join(words)
        for words in (
            head + tail,
            head + replace_random_words(tail, 99, 1),
            head + head,
        )
    ]
    rows = [
        *enumerate(texts),
        (7, "a"),
        (7, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (7, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = filter_kept_documents(docs, near_dedup.find_near_duplicates(docs))
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (None, "b"),
        rows[0],
        rows[2],
        (7, "a"),
        (7, "c"),
    ]


def test_empty_table_has_no_clusters(spark):
    assert not near_dedup.find_near_duplicates(documents(spark, [])).collect()


def test_query_matches_brute_force_clusters(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(
        near_dedup.near_duplicates(spark, sample_dir)
    ) == cluster_by_brute_force(texts)
