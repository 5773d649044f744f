"""The jobs through their command line. The texts and chat turns are made up for the test."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake import cli
from tallylake.llm.jobs import COMMANDS
from tallylake.llm.shards import read_sequences


@pytest.fixture
def run(spark, capsys):
    def command(*arguments) -> str:
        cli.main(
            list(map(str, arguments)), spark, {job.__name__: job for job in COMMANDS}
        )
        return capsys.readouterr().out

    return command


@pytest.fixture
def stored(tmp_path):
    def store(name: str, **columns: list):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return store


def test_finished_turns_are_formatted(run, stored):
    turns = stored("turns", conv_id=[1], turn=[0], role=["user"], text=["Hi"])
    assert "<|turn|>user<|text|>Hi</s>" in run("format_chats", turns)


def test_a_second_crawl_is_compared_with_the_first_and_indexed_on_top(
    run, stored, tmp_path
):
    first = stored("first", doc_id=[1], text=["old\nsame"])
    second = stored("second", doc_id=[2], text=["OLD\nsame"])
    assert run("compare_snapshots", first, second).count("removed") == 2
    assert "true" in run("index_documents", first, tmp_path / "a")
    assert "false" in run(
        "index_documents", second, tmp_path / "b", "--earlier", tmp_path / "a"
    )


def test_a_curriculum_is_built_and_sharded(run, stored, tmp_path):
    docs = stored(
        "docs", doc_id=[1, 2], text=["Hello world", "left out"], source=["a", "b"]
    )
    schedule = stored("schedule", source=["a"], progress=[0.0], weight=[1.0])
    run("build_curriculum", docs, schedule, "--save-to", tmp_path / "mixed")
    run(
        "shard_documents",
        tmp_path / "mixed",
        tmp_path / "the shards",
        "--sequence-length",
        3,
    )
    sequences = read_sequences(str(tmp_path / "the shards"))
    assert [sequence.tolist() for sequence in sequences] == [[15496, 995, 50256]] * 2


def test_executors_need_no_copy_of_the_package(sample_dir, tmp_path):
    program = f"""
import sys
sys.path.insert(0, {str(Path(cli.__file__).parents[1])!r})
from tallylake.llm import exact_dedup, languages, shards
from tallylake.session import local_session
for query in (exact_dedup.exact_duplicates, languages.language_predictions, shards.training_shards):
    assert query(local_session(2), {sample_dir!r}).collect()
"""
    elsewhere = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", program], cwd=tmp_path, env=elsewhere, check=True
    )
