import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col

from tallylake.orders import coverage, csv_ledger, csv_load, extracts, merge, revenue
from tallylake.sources import store
from tallylake.sources.streams import TriggerConfig
from tests.support import (
    DAY,
    NOON,
    Feed,
    after,
    list_data_files,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


def orders(spark, *rows):
    return table(spark, "order_snapshot", *rows).coalesce(1)


def test_dump_limits_rows_per_file_and_overwrites_previous_dump(spark, tmp_path):
    initial_df = orders(spark, *({"order_id": n} for n in range(5)))
    assert (
        extracts.dump_orders(initial_df, str(tmp_path), "nightly", rows_per_file=2) == 5
    )
    assert [
        len(file.read_text().splitlines()) for file in list_data_files(tmp_path)
    ] == [2, 2, 1]

    replacement_df = orders(spark, dict(order_id=9, updated_at=after(microseconds=7)))
    assert extracts.dump_orders(replacement_df, str(tmp_path), "nightly") == 1
    (file,) = list_data_files(tmp_path)
    assert json.loads(file.read_text())["updated_at"] == "2026-09-16T03:00:00.000007Z"
    dump_df = extracts.read_extract(spark, str(tmp_path), "nightly")
    assert collect_sorted_rows(dump_df) == [
        (*collect_sorted_rows(replacement_df)[0], False)
    ]


def test_failed_dump_preserves_previous_dump(spark, tmp_path):
    extracts.dump_orders(orders(spark, dict(order_id=1)), str(tmp_path), "nightly")
    previous_df = extracts.read_extract(spark, str(tmp_path), "nightly")
    failing_df = previous_df.withColumn("amount", 1 / (col("order_id") - 1))
    with pytest.raises(PySparkException):
        extracts.dump_orders(failing_df, str(tmp_path), "nightly")
    assert collect_sorted_rows(previous_df, "order_id") == [(1,)]


@pytest.mark.parametrize("label", ["", ".", "..", "a/..", "*"])
def test_dump_rejects_labels_with_unsafe_paths(spark, tmp_path, label):
    with pytest.raises(ValueError, match="label"):
        extracts.dump_orders(orders(spark), str(tmp_path / "dumps"), label)


def test_poll_resumes_from_stored_watermark(spark, tmp_path):
    rows = [dict(order_id=n, updated_at=after(seconds=n)) for n in range(4)]
    source_df = orders(spark, *rows[:3])
    destination = str(tmp_path)
    assert extracts.poll_orders(source_df, destination, "first", NOON) == (
        2,
        after(seconds=2),
    )
    assert extracts.poll_orders(source_df, destination, "second") == (
        0,
        after(seconds=2),
    )
    assert extracts.poll_orders(orders(spark, *rows), destination, "third") == (
        1,
        after(seconds=3),
    )


def test_only_change_log_captures_deletes_and_intermediate_states(spark):
    snapshot_df = orders(spark, *({"order_id": n} for n in (1, 2, 3)))
    update_times = dict(updated_at=after(seconds=1), logged_at=after(seconds=1))
    changes_df = table(
        spark,
        "order_changes",
        dict(update_times, change_seq=1, order_id=1, status="CANCELED"),
        dict(update_times, change_seq=2, order_id=1),
        dict(change_seq=3, order_id=2, op="DELETE", logged_at=after(seconds=2)),
    )
    assert collect_sorted_rows(
        coverage.compare_capture_methods(snapshot_df, changes_df, NOON)
    ) == [
        ("change_log", 3, 2, 1, 1),
        ("full_dump", 2, 2, 0, 0),
        ("poll", 1, 1, 0, 0),
    ]


def test_merge_and_revenue_combine_dumps_with_cdc_records(spark, tmp_path):
    dump_path, cdc_path, target_path = (
        str(tmp_path / name) for name in ("nightly", "captured", "current")
    )
    snapshot_df = orders(spark, *({"order_id": n} for n in (1, 2, 3)))
    extracts.dump_orders(snapshot_df, str(tmp_path), "nightly")
    delete_event = dict(change_seq=1, order_id=1, op="DELETE")
    cancel_event = dict(
        change_seq=2, order_id=2, status="CANCELED", updated_at=after(seconds=1)
    )
    change_log = Feed(tmp_path, "order_changes").add(delete_event, delete_event)

    def run_capture():
        return extracts.capture_changes(
            spark, change_log.path, cdc_path, str(tmp_path / "state")
        )

    assert run_capture().total("captured") == 1
    assert merge.merge_orders(spark, dump_path, cdc_path, target_path) == 3
    change_log.add(cancel_event, delete_event)
    assert run_capture().total("captured") == 1
    assert merge.merge_orders(spark, dump_path, cdc_path, target_path) == 1
    assert merge.merge_orders(spark, dump_path, cdc_path, target_path) == 0
    assert merge.merge_orders(spark, dump_path, dump_path, target_path) == 0
    assert collect_sorted_rows(
        merge.current_orders(spark, target_path), "order_id", "status", "from_log"
    ) == [
        (2, "CANCELED", True),
        (3, "PAID", False),
    ]

    lake_path = (
        Feed(tmp_path, "lake_events")
        .add(dict(name="checkout_view", user_id="u-1"))
        .path
    )
    assert collect_sorted_rows(
        revenue.viewer_revenue(spark, lake_path, [dump_path])
    ) == [(DAY, 1, 3, 3000, NOON)]
    assert collect_sorted_rows(
        revenue.viewer_revenue(spark, lake_path, [dump_path, cdc_path])
    ) == [(DAY, 1, 1, 1000, after(seconds=1))]


def test_csv_load_uses_bounded_batches_and_propagates_write_errors(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    destination = tmp_path / "loaded"
    exports_dir.mkdir()
    destination.mkdir()
    # Synthetic exports containing an unmatched quote and a row with missing fields.
    for row_count in (1, 2, 3):
        lines = [
            f'{row_count},7,"sku,1,{n},PAID,2026-09-16T03:00:00Z'
            for n in range(row_count)
        ]
        header = "id,user_id,sku,qty,amount,status,created_at"
        (exports_dir / f"{row_count}.csv").write_text(
            "\r\n".join([header, *lines, "1,2"])
        )
    args = [spark, str(exports_dir), str(destination), TriggerConfig(max_bytes=1)]

    (destination / "orders").write_text("a file where the table should be")
    with pytest.raises(StreamingQueryException):
        csv_load.load_exports(*args)
    (destination / "orders").unlink()

    run = csv_load.load_exports(*args)
    assert sorted(metrics["loaded"] for metrics in run.batches()) == [1, 2, 3]
    assert collect_sorted_rows(
        csv_load.exported_orders_table(spark, str(destination)).read()
    ) == [
        (row_count, 7, '"sku', 1, n, "PAID", NOON)
        for row_count in (1, 2, 3)
        for n in range(row_count)
    ]


def test_large_csv_loads_in_bounded_writes_and_resumes_mid_file(
    sliced_spark, tmp_path, monkeypatch
):
    (tmp_path / "exports").mkdir()
    lines = (f"{n},7,sku,1,{n},PAID,\nshort" for n in range(95))
    (tmp_path / "exports/large.csv").write_text("\n".join(["id,a,b,c,d,e,f", *lines]))
    destination = str(tmp_path / "loaded")
    original_create = store.create_if_absent
    args = [sliced_spark, str(tmp_path / "exports"), destination]

    def fail_on_third_commit(spark, location, text):
        if location.endswith("orders/_commits/0000000003"):
            raise OSError("stopped by the test")
        return original_create(spark, location, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "create_if_absent", fail_on_third_commit)
        csv_ledger.load_with_ledger(*args, rows_per_write=10, writes_per_round=3)
    assert csv_ledger.ledger_table(sliced_spark, destination).read().count() == 6
    with pytest.raises(ValueError):
        csv_ledger.load_with_ledger(*args, rows_per_write=20, writes_per_round=3)
    assert csv_ledger.load_with_ledger(*args, 10, 3).total("writes") == 4

    id_chunks = [range(95)[start : start + 10] for start in range(0, 95, 10)]
    assert collect_sorted_rows(
        csv_ledger.ledger_table(sliced_spark, destination).read().drop("file_path")
    ) == [
        (write_num, len(ids), ids[0], ids[-1], sum(ids))
        for write_num, ids in enumerate(id_chunks, 1)
    ]
    loaded_df = csv_ledger.loaded_orders_table(sliced_spark, destination).read()
    assert collect_sorted_rows(loaded_df, "id") == [(n,) for n in range(95)]
    assert (
        max(
            pq.read_metadata(f).num_rows
            for f in list_data_files(f"{destination}/orders")
        )
        == 10
    )


def test_viewer_semi_join_filters_orders_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(revenue.viewer_list_revenue(spark, sample_dir))
    pre_shuffle_plan = plan.partition("Exchange hashpartitioning(order_id")[2]
    assert pre_shuffle_plan.count("LeftSemi") == pre_shuffle_plan.count("FileScan") == 2
