import hashlib
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallylake.llm import shards
from tallylake.llm.corpus import read_documents
from tallylake.llm.permutation import permute
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

SMALL_SHARD_OPTIONS = dict(sequence_length=64, sequences_per_shard=50)
ROWS = [
    *((n, " ".join(generate_words(n, n))) for n in range(60)),
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[
        (200, "twice"),
        (200, "twice"),
        (None, "no id"),
        (300, " ".join(generate_words(0, 3000))),
    ],
]


@pytest.fixture(scope="module")
def folder(spark, codec, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("shards"))
    shards.write_shards(
        with_conflicting_columns(documents(spark, ROWS)),
        folder,
        codec,
        **SMALL_SHARD_OPTIONS,
    )
    return folder


def read_shard_bytes(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(folder).glob("*.bin")}


@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_for_any_size_and_key(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_uniform_and_key_dependent():
    indices, size = np.arange(20_000), 3 * 10**12
    slots = permute(indices, size, 1)
    other_slots = permute(indices, size, 2)
    assert np.histogram(slots, bins=10, range=(0, size))[0].min() > 1800
    for uncorrelated in (indices, other_slots, np.roll(slots, 1)):
        assert abs(np.corrcoef(slots, uncorrelated)[0, 1]) < 0.03
    assert (permute(indices[777:800], size, 1) == slots[777:800]).all()


def test_unshuffling_sequences_recovers_all_documents(spark, codec, folder):
    layout = shards.ShardLayout.read(folder)
    index = shards.read_index(spark, folder).sort("slot").toPandas()
    sequences = np.stack(list(shards.read_sequences(folder)))
    assert list(index.slot) == list(range(layout.sequences)) != list(index.sequence)

    stream = sequences[np.argsort(index.sequence)].ravel()
    assert set(stream[layout.tokens :]) <= {layout.separator}
    starts = sorted(
        (
            row.sequence * layout.sequence_length + start,
            None if pd.isna(doc_id) else doc_id,
        )
        for row in index.itertuples()
        for start, doc_id in zip(row.doc_starts, row.doc_ids)
    )
    ends = np.flatnonzero(stream[: layout.tokens] == layout.separator)
    token_ids = pa.array(
        [stream[start + 1 : end].tolist() for start, end in zip([-1, *ends], ends)]
    )
    doc_ids = [dict(starts)[start + 1] for start in [-1, *ends[:-1]]]
    decoded_docs = zip(doc_ids, codec.decode(token_ids).to_pylist())
    assert Counter(decoded_docs) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_index_offsets_point_to_fixed_stride_sequences(spark, folder):
    files = read_shard_bytes(folder)
    layout = shards.ShardLayout.read(folder)
    assert len(files) == layout.shards > 4
    assert {len(files[name]) for name in sorted(files)[:-1]} == {64 * 50 * 2}
    for row in shards.read_shards(spark, folder).collect():
        sequence_bytes = files[f"shard-{row.shard:06d}.bin"][row.byte_offset :][
            : layout.stride
        ]
        assert hashlib.sha256(sequence_bytes).hexdigest() == row.sha256
        assert np.frombuffer(sequence_bytes, "<u2").tolist() == row.ids


def test_detects_corrupted_shard(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    # Simulate corruption by reversing the shard's bytes.
    (copy_dir / "shard-000001.bin").write_bytes(
        read_shard_bytes(folder)["shard-000001.bin"][::-1]
    )
    with pytest.raises(PySparkException, match="damaged"):
        shards.read_shards(spark, str(copy_dir)).collect()


@pytest.mark.parametrize(
    "start, stop", [(49, 51), (50, 100), (123, None), (10**6, None)]
)
def test_reader_resumes_at_any_slot(folder, start, stop):
    all_sequences = [sequence.tolist() for sequence in shards.read_sequences(folder)]
    resumed = [
        sequence.tolist() for sequence in shards.read_sequences(folder, start, stop)
    ]
    assert resumed == all_sequences[start:stop]


def test_interrupted_write_resumes_with_identical_bytes_regardless_of_partitioning(
    cramped_spark, codec, folder, tmp_path, monkeypatch
):
    docs = documents(cramped_spark, ROWS[::-1]).repartition(3)
    write_pass = shards._write_pass

    def write_pass_then_interrupt(*args):
        write_pass(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(shards, "_write_pass", write_pass_then_interrupt)
        shards.write_shards(docs, str(tmp_path), codec, **SMALL_SHARD_OPTIONS)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.bin")}
    shards.write_shards(docs, str(tmp_path), codec, **SMALL_SHARD_OPTIONS)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder) and 0 < len(
        mtimes
    ) < len(read_shard_bytes(folder))
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_rejects_directory_with_incompatible_shards(spark, codec, folder):
    with pytest.raises(FileExistsError):
        shards.write_shards(
            documents(spark, ROWS), folder, codec, seed=1, **SMALL_SHARD_OPTIONS
        )


def test_empty_table_produces_no_shards(spark, codec, tmp_path):
    assert shards.write_shards(documents(spark, []), str(tmp_path), codec).shards == 0
    assert not shards.read_shards(spark, str(tmp_path)).collect()
    assert not list(shards.read_sequences(str(tmp_path)))


def test_query_indexes_all_tokens_in_sample_corpus(spark, codec, sample_dir):
    docs = read_documents(spark, sample_dir).toArrow()
    index = shards.training_shards(spark, sample_dir).toPandas()
    token_ids = codec.encode(docs["text"].combine_chunks())
    assert index.n_tokens.sum() == len(token_ids.values) + len(docs)
    assert set(index.doc_ids.explode()) == set(docs["doc_id"].to_pylist())
