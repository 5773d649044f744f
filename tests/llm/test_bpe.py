import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import bpe
from tallylake.llm.arrays import TextBatch
from tallylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0　'stmdA7²!é漢😀",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "aa",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts | st.text(), max_size=8))
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_across_unicode_blocks(codec, library):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 7), sys.maxunicode]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)} {chr(code_point)}!"
        for code_point in code_points
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_encode_matches_reference_for_very_long_words(codec, library):
    rng = random.Random(1)
    long_word = "".join(rng.choices(["the", "ing", "re", "tion", "a"], k=20_000))
    texts = [
        "a" * 50_001,
        " " * 9_999 + "x",
        long_word,
        "=" * 129,
        "é" * 3000,
        "ab " * 900_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_token_ids_do_not_depend_on_cache_state(library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 4000)
    codec = bpe.Codec()
    for seed in (1, 1, 2, 3, 4, 5, 1, 5):
        texts = [" ".join(generate_words(seed, 100)), "", "<|endoftext|>" + "=" * 200]
        assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
            library, texts
        )


def test_splits_words_at_unmergeable_byte_pairs(codec, library):
    assert not [token for token in library.get_vocab() if "qz" in token]
    assert codec.cuts(TextBatch(pa.array(["unique eqzone"]))).tolist() == [0, 6, 9, 13]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 255) | st.integers(50_000, 50_300), max_size=12))
)
def test_decode_matches_reference(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == library.decode_batch(id_lists, skip_special_tokens=False)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        bpe.Codec(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_rows_round_trip_and_preserve_columns(cramped_spark, codec):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, "ab " * 10**6),
    ]
    docs = with_conflicting_columns(documents(cramped_spark, rows))
    result = bpe.decode(bpe.encode(docs, codec), codec)
    expected = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert collect_sorted_rows(result, "doc_id", "decoded") == expected
    assert preserves_conflicting_columns(result.drop("ids", "text", "decoded"), "ids")


def test_decode_handles_null_ids_and_empty_tables(spark, codec):
    ids_df = literal_table(spark, [(None,), ([None, -1, 64],)], "ids array<int>")
    assert collect_sorted_rows(bpe.decode(ids_df, codec), "decoded") == [("",), ("a",)]
    assert not bpe.encode_and_decode(documents(spark, []), codec).collect()


def test_round_trip_query_hashes_match_reference(spark, corpus_dir, library):
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted_rows(bpe.bpe_round_trip(spark, corpus_dir)) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in zip(
            docs["doc_id"], docs["text"], encode_with_reference(library, docs["text"])
        )
    ]
