from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from tallylake.plans.scans import get_scan_metrics
from tallylake.sources.commits import BatchId, ConcurrentWriteError
from tallylake.sources.files import JSON_LINES
from tallylake.sources.stored import StoredTable
from tallylake.sources.tables import literal_table
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = "id string, value int"


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "a table"), SCHEMA, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, SCHEMA)


def test_upsert_updates_and_deletes_by_key_including_null_keys(opened, rows):
    table = opened()
    assert table.is_new and collect_sorted_rows(table.read()) == []
    table.upsert(
        rows(("a", 1), ("b", 1), (None, 1), ("never", 0)), None, col("value") == 0
    )
    table.upsert(
        rows(("a", 2), (None, 2), ("c", None), ("b", 0)), None, col("value") == 0
    )
    table.upsert(rows(("a", 3)))
    assert collect_sorted_rows(opened().read()) == [(None, 2), ("a", 3), ("c", None)]
    assert collect_sorted_rows(table.lookup(rows(("a", 9), ("b", 9), (None, 9)))) == [
        (None, 2),
        ("a", 3),
    ]
    assert table.insert_missing(rows(("a", 9), ("b", 9))) == 1
    assert collect_sorted_rows(table.last_written()) == [("b", 9)]
    assert collect_sorted_rows(opened().read()) == [
        (None, 2),
        ("a", 3),
        ("b", 9),
        ("c", None),
    ]


def test_batch_writes_are_idempotent_per_writer(opened, rows):
    assert opened().append(rows(("a", 1)), BatchId("first", 0)) == 1
    assert opened().append(rows(("a", 1)), BatchId("first", 0)) == 0
    assert opened().append(rows(("b", 1)), BatchId("second", 0)) == 1
    assert opened().replace(rows(), BatchId("first", 0)) == 0
    assert collect_sorted_rows(opened().read()) == [("a", 1), ("b", 1)]


def test_failed_write_leaves_table_unchanged(spark, opened, rows):
    opened().replace(rows(("a", 1)))
    failing_df = spark.range(8, numPartitions=4).withColumn(
        "value", 1 / (col("id") - 7)
    )
    with pytest.raises(PySparkException):
        opened().replace(failing_df)
    assert collect_sorted_rows(opened().read()) == [("a", 1)]
    opened().append(rows(("b", 1)))
    assert collect_sorted_rows(opened().read()) == [("a", 1), ("b", 1)]


def test_only_one_concurrent_writer_commits(opened, rows):
    first_writer, second_writer = opened(), opened()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows(("a", 2)))
    assert collect_sorted_rows(opened().read()) == [("a", 1)]


def test_upsert_rewrites_only_affected_buckets_and_preserves_snapshots(
    spark, tmp_path, rows
):
    initial_rows = [(f"id-{n}", 0) for n in range(100)]
    StoredTable(spark, str(tmp_path), SCHEMA, ["id"], buckets=8).replace(
        rows(*initial_rows)
    )
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"], buckets=3)
    snapshot_df = table.read()
    assert table.upsert(rows(("id-0", 1))) == 1
    assert collect_sorted_rows(table.read()) == sorted([("id-0", 1), *initial_rows[1:]])
    assert collect_sorted_rows(snapshot_df) == sorted(
        initial_rows
    ) and "Join" not in get_executed_plan(table.read())

    files_before = set(snapshot_df.inputFiles())
    files_after = set(table.read().inputFiles())
    (replaced_file,), (unused_dir,) = files_before - files_after, table.unused_folders()
    assert len(files_before) == len(files_after) == 8 and unused_dir in replaced_file


def test_compaction_preserves_rows_and_committed_batch_ids(opened, rows):
    for batch_num in range(3):
        opened().append(rows(("a", batch_num)), BatchId("writer", batch_num))
    assert opened().compact() == 3 and len(opened().read().inputFiles()) == 1
    assert opened().append(rows(("a", 2)), BatchId("writer", 2)) == 0


def test_small_lookup_scans_fraction_of_large_table(spark, opened):
    hashed_id = md5(col("id").cast("string")).alias("id")
    opened().append(spark.range(1_000_000).select(hashed_id, lit(1).alias("value")))
    matched_df = opened().lookup(spark.range(999_990, 1_000_010).select(hashed_id))
    assert len(matched_df.collect()) == 10
    assert sum(scan.rows for scan in get_scan_metrics(matched_df)) <= 60_000


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    schema = "id int, dt date"
    table = StoredTable(
        spark, str(tmp_path), schema, ["dt", "id"], JSON_LINES, partition="dt"
    )
    table.append(
        literal_table(spark, [(n, date(2026, 9, n)) for n in range(1, 6)], schema)
    )
    matched_df = table.lookup(literal_table(spark, [(2, date(2026, 9, 2))], schema))
    assert len(matched_df.collect()) == 1
    assert [scan.folders for scan in get_scan_metrics(matched_df)] == [1]
