import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import scratch, signatures, substring_dedup
from tallylake.llm.arrays import TextBatch
from tallylake.llm.corpus import read_documents
from tallylake.llm.shingles import JaccardSimilarity, RollingWordHasher
from tallylake.plans.scans import execute_and_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    jaccard,
    preserves_conflicting_columns,
    generate_words,
    count_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def join_into_lines(words: list[str], *lengths: int) -> str:
    bounds = list(accumulate(lengths, initial=0))
    assert bounds[-1] == len(words)
    return "\n".join(" ".join(words[start:end]) for start, end in pairwise(bounds))


def find_line_spans(text: str, min_words: int) -> list[list[re.Match]]:
    """Return the shortest spans with ``min_words`` that start at each line or end at the last."""
    lines = [line for line in re.finditer(r"[^\n]+\n?", text) if split_words(line[0])]

    def shortest_prefix(lines: list) -> list:
        totals = accumulate(len(split_words(line[0])) for line in lines)
        return next(
            (lines[:n] for n, total in enumerate(totals, 1) if total >= min_words), []
        )

    spans = [
        *(shortest_prefix(lines[n:]) for n in range(len(lines))),
        shortest_prefix(lines[::-1])[::-1],
    ]
    return list(filter(None, spans))


def find_duplicate_line_spans(texts: list[str], min_words: int) -> Iterator[tuple]:
    """Compare spans that share a shingle and yield ``doc_id, start, end, kept_in`` per duplicate."""
    seen, inverted_index = [], defaultdict(set)
    for doc_id, text in enumerate(texts):
        for span in find_line_spans(text, min_words):
            words = split_words(text[span[0].start() : span[-1].end()])
            shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            head = set(shingles[: len(split_words(span[0][0]))])
            current, tail = set(shingles), set(
                shingles[-len(split_words(span[-1][0])) :]
            )
            for span_id in sorted(
                set().union(*(inverted_index[shingle] for shingle in current))
            ):
                source_id, candidate, is_padded = seen[span_id]
                if is_padded and len(span) == 1:
                    continue
                is_similar = len(current & candidate) / len(current | candidate) >= 0.8
                if (
                    source_id < doc_id
                    and is_similar
                    and head & candidate
                    and tail & candidate
                ):
                    yield doc_id, span[0].start(), span[-1].end(), source_id
                    break
            for shingle in current:
                inverted_index[shingle].add(len(seen))
            seen.append(
                (
                    doc_id,
                    current,
                    len(span) > 1 and len(split_words(span[0][0])) >= min_words,
                )
            )


def deduplicate_by_brute_force(texts: list, min_words: int) -> list[tuple]:
    """Compare all paragraphs, line spans and windows; return ``doc_id, cleaned, removed, kept_in``."""
    texts = [text or "" for text in texts]
    paragraphs = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in re.finditer(r"[^\n]+\n?", text)
        if len(split_words(line[0])) >= min_words
    ]
    bags = [count_shingles(line[0], weighted=False) for _, line in paragraphs]
    labels = find_connected_components(
        bags, lambda a, b: not a.keys().isdisjoint(b) and jaccard(a, b) >= 0.8
    )
    occurrences = [
        (label, doc_id, *line.span())
        for label, (doc_id, line) in zip(labels, paragraphs)
    ]
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        spans = [word.span() for word in re.finditer(r"[^ \t-\r]+", text)]
        for first, last in enumerate(range(min_words - 1, len(words))):
            occurrences.append(
                (
                    tuple(words[first : last + 1]),
                    doc_id,
                    spans[first][0],
                    spans[last][1],
                )
            )

    first_doc_ids = {}
    removed_offsets = [set() for _ in texts]
    kept_in = [set() for _ in texts]
    for content, doc_id, start, end in occurrences:
        if first_doc_ids.setdefault(content, doc_id) < doc_id:
            removed_offsets[doc_id].update(range(start, end))
            kept_in[doc_id].add(first_doc_ids[content])
    for doc_id, start, end, first in find_duplicate_line_spans(texts, min_words):
        removed_offsets[doc_id].update(range(start, end))
        kept_in[doc_id].add(first)

    def offsets_to_spans(offsets: set) -> list[tuple]:
        runs = [
            list(run)
            for _, run in groupby(enumerate(sorted(offsets)), lambda p: p[1] - p[0])
        ]
        return [(run[0][1], run[-1][1] + 1) for run in runs]

    cleaned = [
        "".join(c for i, c in enumerate(t) if i not in removed)
        for t, removed in zip(texts, removed_offsets)
    ]
    return list(
        zip(
            range(len(texts)),
            cleaned,
            map(offsets_to_spans, removed_offsets),
            map(sorted, kept_in),
        )
    )


def count_shuffled_rows(plan) -> int:
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    metrics = plan.metrics()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    written = (
        metrics.apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_keeps_only_first_occurrence_of_near_and_exact_duplicates(spark):
    paragraph, passage, short = (
        " ".join(generate_words(*args)) for args in ((1, 90), (2, 50), (3, 49))
    )
    reworded = " ".join(
        [*generate_words(1, 90)[:44], "otherwise", *generate_words(1, 90)[45:]]
    )
    rows = [
        (1, f"{paragraph}\nIntro {passage} outro\n{short}"),
        (2, f"Title\n{reworded}\nEnd"),
        (3, f"😀 before {passage} after {short}"),
    ]
    result = substring_dedup.remove_duplicate_substrings(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "cleaned", "kept_in") == [
        (*rows[0], []),
        (2, "Title\nEnd", [1]),
        (3, f"😀 before  after {short}", [1]),
    ]


def test_removes_multiline_near_duplicates_and_preserves_surrounding_lines(spark):
    # The texts and edits are synthetic. No 50 consecutive words are left unchanged.
    def replace_at(words: list[str], *positions: int) -> list[str]:
        return [f"edit{i}" if i in positions else word for i, word in enumerate(words)]

    short = generate_words(6, 60)
    mixed = generate_words(7, 110)
    verse = generate_words(8, 60)
    unique = generate_words(9, 200)
    unique_verse = join_into_lines(unique, *[2] * 100)
    rows = [
        (1, f"{join_into_lines(short, 20, 20, 20)}\nAll rights reserved"),
        (2, f"Title\n{join_into_lines(replace_at(short, 30), 20, 20, 20)}\nEnd"),
        (3, join_into_lines(replace_at(short, 29), 60)),
        (4, f"{join_into_lines(generate_words(10, 60), 30, 30)}\nAll rights reserved"),
        (5, join_into_lines(mixed, 45, 65)),
        (6, join_into_lines(replace_at(mixed, 49, 80), 45, 65)),
        (7, join_into_lines(verse, *[2] * 30)),
        (8, f"{join_into_lines(replace_at(verse, 30), *[2] * 30)}\n{unique_verse}"),
    ]
    result = substring_dedup.remove_duplicate_substrings(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "cleaned", "kept_in") == [
        (*rows[0], []),
        (2, "Title\nEnd", [1]),
        (3, "", [1]),
        (*rows[3], []),
        (*rows[4], []),
        (6, "", [5]),
        (*rows[6], []),
        (8, unique_verse, [7]),
    ]


@pytest.mark.parametrize("min_words", [7, 50])
def test_deduplication_matches_brute_force(cramped_spark, min_words):
    rng = random.Random(min_words)
    pool = [generate_words(seed, 130) for seed in range(5)]

    def make_paragraph(seed: int) -> str:
        source = rng.choice(pool)
        start = rng.randrange(60)
        pasted = [
            *generate_words(seed, 9),
            *source[start : start + rng.randrange(70)],
            *generate_words(-seed, 3),
        ]
        reworded = replace_random_words(source, rng.randrange(4), seed)
        return " ".join(rng.choice([reworded, pasted, generate_words(seed, 60)]))

    texts = [
        "\n".join(map(make_paragraph, range(n, n + rng.randint(1, 3))))
        for n in range(10, 600, 10)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        texts[1].replace(" ", " \n"),
        "la " * 200,
        "la " * 90,
    ]
    rng.shuffle(texts)
    result = substring_dedup.remove_duplicate_substrings(
        documents(cramped_spark, enumerate(texts)), min_words
    )
    actual = collect_sorted_rows(result, "doc_id", "cleaned", "removed", "kept_in")
    assert actual == deduplicate_by_brute_force(texts, min_words)


def test_rows_with_null_or_equal_ids_are_not_deduplicated_against_each_other(spark):
    passage = " ".join(generate_words(4, 60))
    long_text = " ".join(generate_words(5, 400_000))
    rows = [
        (None, passage),
        *[(1, passage)] * 2,
        *[(2, f"{long_text} {passage}")] * 2,
        (2, "own"),
    ]
    result = substring_dedup.remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [*rows[:3], *[(2, f"{long_text} ")] * 2, (2, "own")]
    assert sorted(collect_sorted_rows(result, "doc_id", "cleaned"), key=str) == sorted(
        expected, key=str
    )
    assert preserves_conflicting_columns(result)


def test_unique_lsh_bands_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    shuffle_counts = []
    write_table = scratch.write_table

    def spy_write_table(df, folder):
        execute_and_count(df)
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return write_table(df, folder)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    texts = [
        join_into_lines(generate_words(seed, 1000), *[10] * 100) for seed in range(100)
    ]
    result = substring_dedup.remove_duplicate_substrings(
        documents(spark, enumerate([*texts, texts[0]]))
    )
    assert collect_sorted_rows(result, "doc_id", "cleaned") == list(
        enumerate([*texts, ""])
    )
    assert 0 < sum(shuffle_counts) < 3 * sum(len(text.splitlines()) for text in texts)


@pytest.mark.parametrize("longest", [4, 120])
def test_overlapping_span_min_hashes_match_per_span_min_hashes(longest):
    rng = np.random.default_rng(longest)
    similarity = JaccardSimilarity()
    hasher = RollingWordHasher(
        TextBatch(pa.array([" ".join(generate_words(11, 300) + ["la"] * 120)]))
    )
    span_args = hasher, rng.integers(5, 300, 200), rng.integers(1, longest + 1, 200)
    actual = signatures.compute_span_min_hashes(
        *similarity.spans_of_runs(*span_args), 90
    )
    assert np.array_equal(
        actual, signatures.min_hashes(similarity.bags_of_runs(*span_args), 90)
    )


def test_empty_input_returns_no_rows(spark):
    assert not substring_dedup.remove_duplicate_substrings(
        documents(spark, [])
    ).collect()


def test_repeated_substrings_query_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    result = substring_dedup.repeated_substrings(spark, sample_dir)
    actual = collect_sorted_rows(
        result, "doc_id", "cleaned", "removed", "kept_in", "removed_chars"
    )
    assert [row[:4] for row in actual] == deduplicate_by_brute_force(texts, 50)
    assert [len(row[1]) + row[4] for row in actual] == list(map(len, texts))
