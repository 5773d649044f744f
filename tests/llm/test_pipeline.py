from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallylake.llm.corpus import read_documents
from tallylake.llm.scratch import saved
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

METADATA_SCHEMA = "lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir, codec):
    sample = read_documents(spark, sample_dir)
    original = sample.filter("n_chars > 3000").orderBy("doc_id").first()
    injected_texts = {
        1001: None,
        1002: "12345 ...",
        1003: "τελείως άγνωστη γλώσσα",
        1004: original.text,
        1005: " ".join(replace_random_words(original.text.split(), 2, 1)),
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items()] * 2
    ]
    docs, ids = (
        with_conflicting_columns(sample.union(documents(spark, rows, METADATA_SCHEMA))),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, saved(stage(spark, docs, sample_dir), name)
        assert name == "bpe" or docs.dtypes == stage_input.dtypes
        ids[name] = Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())

    assert ids["language_id"].keys() == {*range(sample.count()), 1004, 1005}
    assert [ids["exact_dedup"][doc_id] for doc_id in (original.doc_id, 1004, 1005)] == [
        0,
        1,
        1,
    ]
    assert ids["near_dedup"] < ids["exact_dedup"] and 1005 not in ids["near_dedup"]
    assert ids["source_mix"].keys() < ids["near_dedup"].keys()
    assert 1 < max(ids["source_mix"].values()) <= 3 and ids["bpe"] == ids["source_mix"]
    texts = dict(stage_input.select("doc_id", "text").collect())
    for row in docs.collect():
        assert (
            row.round_trips
            and codec.decode(pa.array([row.ids]))[0].as_py() == texts[row.doc_id]
        )
    assert preserves_conflicting_columns(docs, "ids", "position")
    mixed = pa.concat_tables(
        pq.read_table(file) for file in sorted(stage_input.inputFiles())
    )
    assert collect_sorted_rows(docs, "position", "doc_id") == list(
        enumerate(mixed["doc_id"].to_pylist())
    )


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", 7),
        ("exact_dedup", 10),
        ("near_dedup", 8),
        ("source_mix", 8),
        ("bpe", 12),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, sample_dir, name, survivors
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(9, "twice")] * 2,
        (10, "ab " * 10**5),
    ]
    docs = documents(
        spark, [(*row, "en", None, None) for row in texts], METADATA_SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), sample_dir
    )
    assert len(result.collect()) == survivors


@pytest.mark.parametrize(
    "texts, tokens", [([], []), (["?", "Hello world"], [[15496, 995]])]
)
def test_pipeline_handles_empty_or_unlabelled_corpus(spark, tmp_path, texts, tokens):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    documents(spark, rows, METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [
        row.ids for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == tokens
