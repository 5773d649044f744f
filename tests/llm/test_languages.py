import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tallylake.llm import languages
from tallylake.llm.corpus import read_documents
from tallylake.llm.viterbi import decode_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ENGLISH = "the weather was nice and they thought that walking through the woods would be worth it"
GERMAN = "das Wetter ist schön und sie dachten dass sich ein Spaziergang durch den Wald lohnt"
RUSSIAN = "погода была хорошая и они решили пойти гулять в лес"
JAPANESE = "天気が良かったので 森を散歩することにしました"
CHINESE = "天气很好 他们决定去森林里散步"


@pytest.fixture(scope="module")
def model(spark):
    texts = {"en": ENGLISH, "de": GERMAN, "ru": RUSSIAN, "ja": JAPANESE, "zh": CHINESE}
    rows = [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(texts.items())]
    rows += [(7, None, "en"), (8, "unlabelled", None), (None, "123", "digits")]
    return languages.fit_languages(
        with_conflicting_columns(documents(spark, rows, "lang string"))
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 400), max_size=5), st.integers(0, 300), st.integers(0, 99)
)
def test_span_scores_match_reference_viterbi(lengths, penalty, seed):
    bounds = np.cumsum([0, *lengths])
    scores = np.random.default_rng(seed).integers(-9, 1, (bounds[-1], 3), np.int32)
    starts, ends, labels = decode_spans(scores, bounds, penalty)
    assert [*starts, bounds[-1]] == [0, *ends] and set(bounds) <= {0, *ends}

    best_score = 0
    for sequence in np.split(scores, bounds[1:-1]):
        state = np.zeros(3)
        for emission in sequence:
            state = emission + np.maximum(state, state.max() - penalty)
        best_score += state.max()
    switches = len(starts) - np.count_nonzero(lengths)
    score = sum(
        scores[start:end, label].sum()
        for start, end, label in zip(starts, ends, labels)
    )
    assert score - penalty * switches == best_score


def test_multilingual_text_is_labelled_per_span(spark, model):
    text = f"😀 {GERMAN} 42 {ENGLISH} {ENGLISH}\n{RUSSIAN} {JAPANESE}"
    (row,) = languages.identify_languages(
        documents(spark, [(1, text)]), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.lang_spans] == [
        ("de", GERMAN),
        ("en", f"{ENGLISH} {ENGLISH}"),
        ("ru", RUSSIAN),
        ("ja", JAPANESE),
    ]
    assert (row.lang_pred, row.score) == ("en", pytest.approx(32 / 59))


def test_single_loanword_starts_span_only_if_script_is_incompatible(spark, model):
    rows = [(1, f"{ENGLISH} Spaziergang {ENGLISH}"), (2, f"{ENGLISH} щука {ENGLISH}")]
    result = languages.identify_languages(documents(spark, rows), model)
    assert collect_sorted_rows(result, "doc_id", "lang_spans.lang") == [
        (1, ["en"]),
        (2, ["en", "ru", "en"]),
    ]


def test_edge_case_texts_are_undetermined_only_without_letters(cramped_spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "ελληνικά",
        CHINESE,
        CHINESE,
        (GERMAN + " ") * 30_000,
    ]
    docs = with_conflicting_columns(documents(cramped_spark, enumerate(texts)))
    result = languages.identify_languages(docs, model)
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(result, "text", "lang_pred", "score")
    }
    for text, (lang, score) in predictions.items():
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert predictions["ελληνικά"] == ("en", 0) and predictions[texts[-1]] == ("de", 1)
    assert predictions[CHINESE][0] == "zh" and preserves_conflicting_columns(
        result, "score"
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, GERMAN),
        (3, RUSSIAN),
        (4, "ελληνικά"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = languages.filter_by_language(docs, model, ["en", "de"])
    assert filtered.columns == docs.columns and preserves_conflicting_columns(filtered)
    assert collect_sorted_rows(filtered, "doc_id") == [(None,), (1,), (1,)]


def test_handles_empty_training_and_input_tables(spark, model):
    empty_model = languages.fit_languages(documents(spark, [], "lang string"))
    result = languages.identify_languages(documents(spark, [(1, ENGLISH)]), empty_model)
    assert collect_sorted_rows(result, "lang_pred", "score", "lang_spans") == [
        ("und", 0, [])
    ]
    assert not languages.identify_languages(documents(spark, []), model).collect()


def test_predictions_are_accurate_on_held_out_documents(spark, corpus_dir):
    labels = read_documents(spark, corpus_dir).select("doc_id", "lang")
    rows = (
        languages.language_predictions(spark, corpus_dir)
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    corrupted_label = when(languages.is_held_out(), "forged").otherwise(col("lang"))
    docs = (
        read_documents(spark, sample_dir)
        .withColumn("lang", corrupted_label)
        .drop("source")
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        languages.language_predictions(spark, str(d)) for d in (sample_dir, tmp_path)
    )
    assert collect_sorted_rows(after) == collect_sorted_rows(before)
