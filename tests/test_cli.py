"""Tests for the CLI, including batch jobs chained as a scheduler would run them."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake import cli
from tallylake.jobs import read_stored
from tallylake.sources.streams import LIVE_TRIGGER, TriggerConfig
from tests.support import DAY, NOON, Feed, after, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main(list(map(str, args)), spark)
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def stored(spark):
    return lambda location, *columns: collect_sorted_rows(
        read_stored(spark, str(location)), *columns
    )


def test_parses_arguments_by_parameter_type():
    parse = cli.build_parser().parse_args
    args = parse(
        ["watch_confirmations", "lake", "tool", "alerts", "state", "--deadline", "90s"]
        + ["--funnel", "a", "b", "--pace", "every=10 seconds,max_files=3"]
    )
    assert (args.tool, args.funnel) == ("tool", ["a", "b"])
    assert args.deadline == timedelta(seconds=90)
    assert args.pace == TriggerConfig(every="10 seconds", max_files=3)
    assert (
        parse(["run_collector", "in", "out", "state", "--pace", "live"]).pace
        == LIVE_TRIGGER
    )
    assert parse(["clean_outbox", "outbox", "2026-09-16T12:00+09:00"]).now == NOON


def test_saves_query_results_and_reports_job_counts(run, tmp_path):
    events = Feed(tmp_path, "lake_events").add(
        {}, dict(event_id="next", received_at=after(days=1))
    )
    output_path = tmp_path / "saved"
    run("business_day_view", tmp_path, "--day", "2026-09-17", "--save-to", output_path)
    assert pq.read_table(output_path)["event_id"].to_pylist() == ["next"]

    report = run("count_hourly", events.path, tmp_path / "hours", tmp_path / "state")
    assert "{'changed': 2}" in report


def test_streaming_and_batch_jobs_accept_json_lines(run, stored, tmp_path):
    (tmp_path / "feed").mkdir()
    event = '{"name":"search","amount":2,"received_at":"2026-09-16T03:10:00Z","dt":"2026-09-16"}'
    for name in "ab":
        (tmp_path / f"feed/{name}.jsonl").write_text(event)
    source, hourly_counts, summary = (
        tmp_path / name for name in ("feed/*.jsonl", "hours", "summary")
    )
    run("count_hourly", source, hourly_counts, tmp_path / "state")
    assert stored(hourly_counts) == [(NOON, "search", 2, 4)]
    run("build_summary", source, summary)
    assert stored(summary, "dt", "events") == [(DAY, 2)]


def test_live_job_propagates_streaming_query_failure(run, tmp_path):
    events = Feed(tmp_path, "lake_events").add({})
    (tmp_path / "hours").write_text("a file where the table should be")
    with pytest.raises(StreamingQueryException):
        run(
            "count_hourly",
            events.path,
            tmp_path / "hours",
            tmp_path / "state",
            "--pace",
            "live",
        )


def test_builds_and_refreshes_summary(run, stored, tmp_path):
    lake = Feed(tmp_path, "lake_events").add({}, {}).path
    summary = tmp_path / "summary"
    with pytest.raises(FileNotFoundError):
        run("read_stored", summary)
    assert [run("build_summary", lake, summary) for _ in range(2)] == ["1", "1"]
    assert [run("refresh_daily_summary", lake, summary, 1) for _ in range(2)] == [
        "1",
        "0",
    ]
    assert stored(summary, "dt", "events") == [(DAY, 4)]
    assert (
        run("list_expirable", summary).split()
        == sorted(map(str, summary.glob("*/dt=*")))[:2]
    )


def test_reports_scan_cost_and_file_inventory_for_existing_lake(run, tmp_path):
    lake, scan, inventory = (tmp_path / name for name in ("lake", "scan", "folders"))
    for day in (DAY, DAY + timedelta(days=1)):
        Feed(lake / f"dt={day}", "lake_events").add({})
    run("measure_scan", lake, DAY, "name", "amount", "--save-to", scan)
    (cost,) = pq.read_table(scan).to_pylist()
    assert cost["files_read"] == 1 and 0 < cost["share_of_all_columns"] < 1
    run("inventory_folder", lake, "--save-to", inventory)
    assert max(pq.read_table(inventory)["files"].to_pylist()) == 2


def test_dumps_and_polls_orders_and_builds_history(run, stored, tmp_path):
    orders = (
        Feed(tmp_path, "order_snapshot").add(dict(order_id=1), dict(order_id=2)).path
    )
    delete = dict(change_seq=1, order_id=2, op="DELETE", logged_at=after(hours=1))
    changes = Feed(tmp_path, "order_changes").add(delete).path
    history = tmp_path / "history"
    assert run("dump_order_table", orders, tmp_path / "extracts", "nightly") == "2"
    assert "rows=2" in run("poll_order_table", orders, tmp_path / "extracts", "first")
    assert "rows=0" in run("poll_order_table", orders, tmp_path / "extracts", "second")
    assert run("build_order_history", orders, changes, history, NOON) == "2"
    assert stored(history, "order_id", "valid_to") == [(1, None), (2, after(hours=1))]


def test_loads_sweeps_completes_and_cleans_up_outbox_row(run, stored, tmp_path):
    source = (
        Feed(tmp_path, "event_outbox").add(dict(outbox_id=1), dict(outbox_id=2)).path
    )
    log = (
        Feed(tmp_path, "delivery_log")
        .add(dict(record_seq=1, outbox_id=1, http_status=200))
        .path
    )
    outbox = tmp_path / "outbox"
    queue = tmp_path / "queue"
    assert run("load_outbox", source, outbox) == "2"
    assert "outbox-1" in run(
        "sweep_outbox", outbox, queue, after(hours=1), "--batch-size", 1
    )
    assert run("update_outbox", outbox, log) == "1"
    assert run("clean_outbox", outbox, after(days=2), "--retention", "1d") == "1"
    assert stored(outbox, "outbox_id", "status") == [(2, "PENDING")]


def test_loads_inserts_and_deduplicates_discount_links(run, stored, tmp_path):
    item = dict(
        item_id=7, price=50, discounts=[dict(condition_id=1, created_at=NOON)] * 2
    )
    catalog = Feed(tmp_path, "catalog_items").add(item).path
    links = tmp_path / "links"
    assert run("load_discount_links", catalog, links) == "2"
    report = run(
        "link_discounts", catalog, links, NOON, "--conditions", "1=10,2=50,3=51"
    )
    assert "inserted=1" in report
    run("repair_discount_links", links)
    assert stored(links) == [(7, 1, NOON), (7, 2, NOON)]


def test_rule_file_comparison_lists_affected_clients(run, tmp_path):
    client = dict(call_id=1, platform="ios", channel="beta", app_version="3.10.0")
    log = Feed(tmp_path, "request_log").add(client).path
    old = tmp_path / "old.jsonl"
    new = tmp_path / "new.jsonl"
    old.write_text('{"feature":"chat","platform":"ios","since":"4"}')
    new.write_text(
        '{"feature":"chat","platform":"ios","since":"3.9","channels":["beta"]}'
    )
    assert "false" in run("gate_features", log, old) and "true" in run(
        "gate_features", log, new
    )
    assert "3.10.0" in run("compare_rule_files", log, old, new)
    assert "3.10.0" not in run("compare_rule_files", log, new, new)


def test_reconciles_routes_and_resends_missing_events(run, stored, tmp_path):
    downtime_event = dict(event_id="lost", name="purchase", received_at=after(hours=-2))
    next_day_event = dict(
        event_id="later", name="purchase", received_at=after(hours=22)
    )
    source = Feed(tmp_path, "lake_events").add(downtime_event, next_day_event).path
    lake, tool, gaps = (tmp_path / name for name in ("lake", "tool", "gaps"))
    run(
        "route_events",
        source,
        lake,
        tool,
        tmp_path / "state",
        "--downtime",
        "23:00",
        "01:30",
    )
    run("reconcile_routes", lake, tool, "--day", DAY, "--save-to", gaps)
    assert pq.read_table(gaps)["missing"].to_pylist() == [1]
    assert run("resend_to_tool", lake, tool, DAY) == "Resend(before=0, after=1)"
    assert stored(tool / "events", "event_id") == [("lost",)]
