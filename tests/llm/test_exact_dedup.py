import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from tallylake.llm import exact_dedup
from tallylake.llm.corpus import filter_kept_documents
from tallylake.llm.directory import KEY_BITS, HashDirectory, bucket_prefix_range
from tallylake.statements import statement_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_shuffled_columns

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compute_expected_groups(rows: list[tuple], pick_id=max) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            pick_id(ids),
            len(ids),
            doc_id == pick_id(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def generate_corpus(size: int) -> list[tuple]:
    rng = random.Random(7)
    texts = [" ".join(generate_words(rng.randrange(size // 2), 9)) for _ in range(size)]
    texts = [rng.choice([text, text.upper(), "The hot text."]) for text in texts]
    texts += [*EDGE_CASE_TEXTS, "É", "é", "x" * 3_000_000 + "A", "X" * 3_000_000 + "a"]
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize(
    "hash_of",
    [xxhash64, lambda text: shiftleft(xxhash64(text), 62)],
    ids=["usual", "colliding"],
)
def test_groups_by_byte_equality_despite_hash_collisions(cramped_spark, hash_of):
    rows = generate_corpus(400)
    docs = documents(cramped_spark, rows)
    result = exact_dedup.find_exact_duplicates(
        docs, bucket_bytes=200_000, hash_of=hash_of
    )
    assert collect_sorted_rows(result, *COLUMNS) == compute_expected_groups(rows)


@pytest.mark.parametrize("keep_largest, keep_id", [(True, 297), (False, 0)])
def test_hot_text_is_emitted_once_per_task_across_batches(keep_largest, keep_id):
    ids = [*range(150, 300), *range(150)]
    texts = [b"cold %d" % doc_id if doc_id % 3 else b"Hot" for doc_id in ids]
    table = pa.table({"doc_id": ids, "checksum": ids, "row": range(300), "text": texts})
    batches = exact_dedup._merge_duplicates(
        iter(table.to_batches(7)), True, keep_largest
    )
    merged = pa.Table.from_batches(batches).to_pylist()
    (hot_row,) = [row for row in merged if row["text"] == b"hot"]
    assert (hot_row["doc_id"], hot_row["copies"]) == (keep_id, 100)
    assert sorted(row["doc_id"] for row in merged) == sorted(ids)
    assert all(
        (row["entry"] == hot_row["entry"]) == (row["doc_id"] % 3 == 0) for row in merged
    )


def test_directory_splits_only_overflowing_buckets_and_doubles_as_needed():
    directory = HashDirectory()
    directory.make_room(np.array([1, 1, 1, 1, 2, 2, 9, 4]), capacity=5)
    assert directory.slots.tolist() == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]
    directory.make_room(np.array([3, 0, 0, 3, 0, 0, 0, 0]), capacity=5)
    assert (
        directory.slots.tolist()[:4] == [0b100] * 2 + [0b101] * 2
        and directory.depth == 3
    )


def test_incremental_index_grows_and_stores_each_text_once(spark, tmp_path):
    rows = sorted(generate_corpus(600)[:-2])
    previous_dir = None
    depths = []
    for step, (start, stop) in enumerate([(0, 60), (60, 605), (605, len(rows))]):
        index_dir = f"{tmp_path}/{step}"
        docs = documents(spark, rows[start:stop])
        result = exact_dedup.index_texts(
            docs, index_dir, previous_dir, keep_largest=False, bucket_bytes=2000
        )
        assert (
            collect_sorted_rows(result, *COLUMNS)
            == compute_expected_groups(rows[:stop], min)[start:]
        )
        previous_dir = index_dir
        depths = [*depths, HashDirectory.read(index_dir).depth]

    pages = HashDirectory.read(previous_dir).pages
    stored_texts = []
    for bucket, page in pages.items():
        keys = range(1 << KEY_BITS)[bucket_prefix_range(bucket, KEY_BITS)]
        page_rows = pq.read_table(page.path).to_pylist()
        stored_texts += [row["text"] for row in page_rows if row["key"] in keys]
    assert sorted(stored_texts) == sorted(
        {(text or "").encode().lower() for _, text in rows}
    )
    assert depths[0] < depths[1] and any(
        "/1/pages/" in page.path for page in pages.values()
    )
    with pytest.raises(FileExistsError):
        exact_dedup.index_texts(documents(spark, []), previous_dir)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (1, "a"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, "A"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    decisions = exact_dedup.find_exact_duplicates(docs, fold_case=False)
    sizes = collect_sorted_rows(decisions.filter("kept"), "doc_id", "group_size")
    assert sizes == [(None, 2), (2, 1), (2, 4), (3, 1)]
    deduped = filter_kept_documents(docs, decisions)
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (None, "c"),
        (2, "a"),
        (2, "b"),
        (3, "A"),
    ]
    assert deduped.columns == docs.columns and preserves_conflicting_columns(deduped)
    shuffles = get_shuffled_columns(
        filter_kept_documents(docs, decisions.hint("merge"))
    )
    assert sum("text" in columns for columns in shuffles) == 1


def test_empty_table_has_no_groups(spark):
    assert not exact_dedup.find_exact_duplicates(documents(spark, [])).collect()


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{corpus_dir}/documents.parquet")
        )
        expected = connection.sql(
            statement_of(exact_dedup.exact_duplicates)
        ).to_arrow_table()
    assert_same_rows(
        exact_dedup.exact_duplicates(spark, corpus_dir).toArrow(), expected
    )
