"""Test state retention and eviction in the streaming jobs."""

from tallylake.jobs import read_stored
from tallylake.sources.streams import TriggerConfig
from tallylake.streaming import (
    counts,
    dead_letters,
    dedup,
    live_revenue,
    minute_quota,
    unconfirmed,
)
from tests.odd_rows import make_collector_event
from tests.support import NOON, Feed, after, list_data_files, collect_sorted_rows

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def get_stream_paths(tmp_path) -> list[str]:
    return [str(tmp_path / "output"), str(tmp_path / "state")]


def test_dedup_refreshes_ttl_on_duplicate_and_evicts_inactive_ids(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    feed = Feed(tmp_path, "lake_events").add(dict(event_id="quiet"), {})
    for hours in (24, 48, 73):
        feed.add(dict(received_at=after(hours=hours)))
    dedup.deduplicate(
        spark, feed.path, output_path, state_path, pace=ONE_FILE_PER_TRIGGER
    )
    assert collect_sorted_rows(
        dedup.deduplicated_events_table(spark, output_path).read(),
        "event_id",
        "received_at",
    ) == [
        ("e", NOON),
        ("e", after(hours=73)),
        ("quiet", NOON),
    ]
    assert collect_sorted_rows(
        dedup.dedup_state_table(spark, state_path).read(), "received_at"
    ) == [(after(hours=73),)]
    assert len(list_data_files(f"{state_path}/memory")) == 4


def test_hourly_counts_cap_state_store_partitions(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "5000")
    counts.count_hourly(
        isolated_spark,
        Feed(tmp_path, "lake_events").add({}).path,
        output_path,
        state_path,
    )
    assert collect_sorted_rows(
        counts.hourly_counts_table(spark, output_path).read()
    ) == [(NOON, "page_view", 1, None)]
    assert (
        len(list(tmp_path.glob("state/position/state/0/[0-9]*")))
        == counts.STATE_PARTITIONS
    )
    assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_quota_state_retains_only_current_minute_counters(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    feed = Feed(tmp_path, "ingest_requests")
    for n, seconds in enumerate((0, 59, 60)):
        received_at = after(seconds=seconds)
        feed.add(
            dict(
                request_id=n,
                route="gateway",
                received_at=received_at,
                event_texts=[None] * 3,
            )
        )
    minute_quota.limit_devices(
        spark, feed.path, output_path, state_path, pace=ONE_FILE_PER_TRIGGER
    )
    admissions_df = minute_quota.admissions_table(spark, output_path).read()
    assert collect_sorted_rows(admissions_df.drop("device_id", "minute_start")) == [
        (0, 3, 0),
        (1, 2, 1),
        (2, 3, 0),
    ]
    counters_df = minute_quota.counters_table(spark, state_path).read()
    assert collect_sorted_rows(counters_df) == [(None, after(minutes=1), 3)]


def test_alerts_on_unconfirmed_event_once_tool_watermark_passes_deadline(
    spark, tmp_path
):
    output_path, state_path = get_stream_paths(tmp_path)
    lake_feed = Feed(tmp_path, "lake_events")
    tool_feed = Feed(tmp_path, "tool_events")

    def run_monitor():
        return unconfirmed.watch_confirmations(
            spark, lake_feed.path, tool_feed.path, output_path, state_path
        )

    lake_feed.add(
        *(
            dict(event_id=event_id, name="purchase")
            for event_id in ("just in time", "too late")
        )
    )
    tool_feed.add(dict(event_id="other", logged_at=after(minutes=10)))
    assert run_monitor().total("alerts") == 0
    lake_feed.add(dict(event_id="open", name="purchase", received_at=after(minutes=20)))
    tool_feed.add(
        dict(event_id="just in time", logged_at=after(minutes=10)),
        dict(event_id="too late", logged_at=after(minutes=11)),
    )
    assert run_monitor().total("alerts") == 1
    assert collect_sorted_rows(
        unconfirmed.alerts_table(spark, output_path).read(), "event_id"
    ) == [("too late",)]
    lake_feed.add(
        dict(event_id="next hour", name="purchase", received_at=after(minutes=70))
    )
    tool_feed.add(dict(event_id="other", logged_at=after(minutes=70)))
    assert run_monitor().batches() == [{"alerts": 1, "waiting": 1, "lag_s": 0}]
    pending_df = unconfirmed.pending_events_table(spark, state_path).read()
    assert collect_sorted_rows(pending_df, "event_id") == [("next hour",), ("other",)]


def test_reports_lag_for_stalled_tool_without_rewriting_pending_events(
    spark, tmp_path, caplog
):
    output_path, state_path = get_stream_paths(tmp_path)
    lake_feed = Feed(tmp_path, "lake_events")
    tool_feed = Feed(tmp_path, "tool_events")
    for minutes in (0, 5, 30):
        lake_feed.add(dict(name="purchase", received_at=after(minutes=minutes)))
    run = unconfirmed.watch_confirmations(
        spark,
        lake_feed.path,
        tool_feed.path,
        output_path,
        state_path,
        pace=ONE_FILE_PER_TRIGGER,
    )
    assert [(batch["waiting"], batch["lag_s"]) for batch in run.batches()] == [
        (1, 0),
        (2, 300),
        (3, 1800),
    ]
    assert "the tool is 0:30:00 behind" in caplog.text
    assert len(list_data_files(f"{state_path}/waiting")) == 3


def test_delivered_id_retains_only_marker_and_is_never_dead_lettered(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    delivery_log = Feed(tmp_path, "delivery_log")
    for seq, status in enumerate((500, 200, 404)):
        failed_attempt = dict(record_seq=10 + seq, outbox_id=2, http_status=500)
        delivery_log.add(
            dict(record_seq=seq, outbox_id=1, http_status=status), failed_attempt
        )
    dead_letters.collect_dead_letters(
        spark, delivery_log.path, output_path, state_path, pace=ONE_FILE_PER_TRIGGER
    )
    assert collect_sorted_rows(read_stored(spark, output_path)) == []
    assert collect_sorted_rows(read_stored(spark, f"{state_path}/delivered")) == [(1,)]
    assert collect_sorted_rows(
        read_stored(spark, f"{state_path}/attempts"), "outbox_id"
    ) == [(2,)]


def test_each_schema_version_raises_one_alert(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    alert_counts = []
    for n, version in enumerate((1, 1, 2)):
        line = make_collector_event(
            schemaVersion=version, receivedAt=f"2026-09-1{6 + n}T03:00:00Z"
        )
        (archive_dir / f"{n}.jsonl").write_text(line)
        alert_counts.append(
            counts.watch_versions(
                spark, str(archive_dir), output_path, state_path
            ).total("alerts")
        )
    assert alert_counts == [1, 0, 1]
    alerts_df = counts.version_alerts_table(spark, output_path).read()
    assert collect_sorted_rows(alerts_df) == [(1, NOON), (2, after(days=2))]


def test_deletes_user_revenue_row_when_last_order_is_reassigned(spark, tmp_path):
    output_path, state_path = get_stream_paths(tmp_path)
    snapshot = Feed(tmp_path, "order_snapshot")
    snapshot.add(dict(order_id=1), dict(order_id=2, user_id="u-2"))
    change_log = Feed(tmp_path, "order_changes")
    change_log.add(dict(change_seq=2, order_id=1, user_id="u-2", amount=5))
    change_log.add(dict(change_seq=1, order_id=1, op="DELETE"))
    run = live_revenue.track_revenue(
        spark,
        snapshot.path,
        change_log.path,
        output_path,
        state_path,
        ONE_FILE_PER_TRIGGER,
    )
    assert run.batches() == [{"users": 2, "orders": 1}, {"users": 0, "orders": 0}]
    assert collect_sorted_rows(
        live_revenue.revenue_table(spark, output_path).read()
    ) == [("u-2", 2, 1005)]
