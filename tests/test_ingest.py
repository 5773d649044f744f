"""Ingestion tests. All events and malformed lines in this module are synthetic."""

import json
import time
from datetime import date
from decimal import Decimal

from tallylake.ingest import collector, day_report, gateway, server, warehouse
from tallylake.sources.streams import TriggerConfig
from tallylake.sources.tables import literal_table, read_table
from tallylake.streaming import counts
from tests.odd_rows import make_collector_event, make_gateway_event
from tests.support import (
    DAY,
    NOON,
    Feed,
    after,
    list_data_files,
    collect_sorted_rows,
    get_shuffled_columns,
)

FIRST_ENTRY = {"requestId": 1, "entryNo": 1}


def read_json_lines(folder) -> list[dict]:
    lines = (
        line
        for file in list_data_files(folder)
        for line in file.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def get_stream_paths(tmp_path) -> list[str]:
    return [str(tmp_path / "events"), str(tmp_path / "state")]


def test_collector_timestamps_and_partitions_events_and_stores_rejects(spark, tmp_path):
    forged = make_collector_event(eventId="forged", receivedAt="1999-01-01T00:00:00Z")
    texts = [
        forged,
        make_collector_event(eventId=""),
        make_collector_event(name=""),
        '{"eventId":"torn"',
    ]
    feed = Feed(tmp_path, "ingest_requests").add(
        dict(request_id=1, event_texts=texts),
        dict(
            request_id=2,
            event_texts=[make_collector_event()] * 2100,
            received_at=after(hours=1),
        ),
        dict(request_id=3, event_texts=[make_collector_event()], route="gateway"),
    )
    run = collector.run_collector(spark, feed.path, *get_stream_paths(tmp_path))

    assert run.batches() == [{"accepted": 2101, "rejected": 3}]
    day_dir = tmp_path / "events/status=accepted/dt=2026-09-16"
    ingest_metadata = {
        "receivedAt": "2026-09-16T03:00:00.000000Z",
        "_ingest": FIRST_ENTRY,
    }
    assert read_json_lines(day_dir / "hour=03") == [
        json.loads(forged) | ingest_metadata
    ]
    line_counts = sorted(
        len(file.read_text().splitlines())
        for file in list_data_files(day_dir / "hour=04")
    )
    assert line_counts == [100, 1000, 1000]
    rejected = read_json_lines(tmp_path / "events/status=rejected")
    assert {line["text"]: line["reason"] for line in rejected} == {
        texts[1]: "no_event_id",
        texts[2]: "no_name",
        texts[3]: "no_event_id",
    }
    assert (
        collector.run_collector(spark, feed.path, *get_stream_paths(tmp_path)).total(
            "accepted"
        )
        == 0
    )


def test_collector_flushes_on_processing_time_trigger(spark, tmp_path):
    feed = Feed(tmp_path, "ingest_requests")
    run = collector.run_collector(
        spark, feed.path, *get_stream_paths(tmp_path), TriggerConfig(every="1 second")
    )
    try:
        feed.add(dict(request_id=1, event_texts=[make_collector_event()]))
        deadline = time.monotonic() + 120
        while not run.total("accepted") and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        run.query.stop()
    assert len(read_json_lines(tmp_path / "events")) == 1


def test_gateway_quota_counts_only_accepted_entries(spark, tmp_path):
    valid = make_gateway_event(receivedAt="1999-01-01T00:00:00Z")
    invalid = make_gateway_event(insertId="x")
    sender = dict(route="gateway", device_id="d", origin="https://shop.test")
    feed = Feed(tmp_path, "ingest_requests").add(
        dict(
            sender, request_id=1, event_texts=[valid] * 3, user_agent="HeadlessChrome"
        ),
        dict(sender, request_id=2, event_texts=[valid], origin="https://example.com"),
        dict(sender, request_id=3, event_texts=[invalid, valid]),
    )
    gateway_args = [
        spark,
        feed.path,
        *get_stream_paths(tmp_path),
        ["https://shop.test"],
        2,
    ]
    assert gateway.run_gateway(*gateway_args).batches() == [
        {"accepted": 1, "rejected": 5}
    ]
    feed.add(dict(sender, request_id=4, event_texts=[valid, invalid, valid]))
    assert gateway.run_gateway(*gateway_args).batches() == [
        {"accepted": 1, "rejected": 2}
    ]

    outcomes = [
        row[2]
        for row in collect_sorted_rows(
            gateway.read_outcomes(spark, str(tmp_path / "events"))
        )
    ]
    assert outcomes == [
        *["bot"] * 3,
        "origin",
        "insert_id",
        *["accepted"] * 2,
        *["quota"] * 2,
    ]
    accepted = read_json_lines(tmp_path / "events/status=accepted/dt=2026-09-16")
    assert [line["receivedAt"] for line in accepted] == [
        "2026-09-16T03:00:00.000000Z"
    ] * 2


def test_server_events_are_partitioned_by_event_time_with_utc_offset(spark, tmp_path):
    occurred_at = "2026-03-01T15:30:00Z"
    extra_fields = ({"requestId": "trace-abc"}, {"receivedAt": 5})
    texts = [
        json.dumps({"occurredAt": occurred_at} | fields) for fields in extra_fields
    ]
    feed = Feed(tmp_path, "ingest_requests")
    feed.add(dict(request_id=1, route="server", event_texts=texts))
    server.run_server_route(
        spark, feed.path, *get_stream_paths(tmp_path), offset_hours=9
    )

    assert read_json_lines(tmp_path / "events/status=accepted/dt=2026-03-02") == [
        {"_ingest": FIRST_ENTRY, "occurredAt": occurred_at, "requestId": "trace-abc"}
    ]
    assert [
        line["text"] for line in read_json_lines(tmp_path / "events/status=rejected")
    ] == texts[1:]
    landed = server.read_server_events(spark, str(tmp_path / "events"))
    days = collect_sorted_rows(landed, "dt_utc", "dt_kst")
    assert days == [(None, None), (date(2026, 3, 1), date(2026, 3, 2))]


def test_warehouse_loads_incrementally_and_keeps_first_event_per_id(spark, tmp_path):
    archive = tmp_path / "archive/dt=2026-09-16"
    target = str(tmp_path / "warehouse")
    archive.mkdir(parents=True)
    original = make_collector_event(eventId="a")
    duplicate = make_collector_event(eventId="a", name="changed")
    (archive / "1.jsonl").write_text(f'{original}\n\n{duplicate}\n{{"eventId":"torn"')
    (archive / "2.jsonl").write_text(
        f"{duplicate}\n{make_collector_event(eventId='b')}\n"
    )
    (archive / "notes.txt").write_text(make_collector_event(eventId="not archived"))

    def load():
        return warehouse.load_archive(spark, str(archive.parent), target).batches()

    assert load() == [{"inserted": 2, "quarantined": 1}]
    assert load() == []
    (archive / "0.jsonl").write_text(duplicate)
    assert load() == [{"inserted": 0, "quarantined": 0}]

    (archive / "3.jsonl").write_text(f"{make_collector_event(eventId='c')}\n" * 2)
    reloads = [
        warehouse.reload_archive(spark, str(archive.parent), target) for _ in range(2)
    ]
    assert [row[1:] for row in collect_sorted_rows(reloads[0])] == [
        (1, 0, 1),
        (2, 0, 2),
        (2, 0, 2),
        (2, 1, 1),
    ]
    assert {row.inserted for row in reloads[1].collect()} == {0}
    events = warehouse.events_table(spark, target).read()
    assert collect_sorted_rows(events, "event_id", "name") == [
        (event_id, "item_viewed") for event_id in "abc"
    ]
    quarantined = warehouse.quarantine_table(spark, target).read()
    assert collect_sorted_rows(quarantined, "line_no", "broken_text") == [
        (4, '{"eventId":"torn"')
    ]


def test_query_on_v1_field_misses_v2_items(spark, tmp_path):
    v1_events = [make_collector_event(eventId=f"old-{n}") for n in range(2)]
    v2_payload = {"items": [42, 43]}
    v2_events = [
        make_collector_event(eventId=f"new-{n}", schemaVersion=2, payload=v2_payload)
        for n in range(3)
    ]
    feed = Feed(tmp_path, "ingest_requests").add(
        dict(request_id=1, event_texts=v1_events)
    )
    warehouse.collect_and_report(spark, feed.path, str(tmp_path / "run"))
    feed.add(
        dict(
            request_id=2, event_texts=v1_events + v2_events, received_at=after(hours=1)
        )
    )
    report = warehouse.collect_and_report(spark, feed.path, str(tmp_path / "run"))
    assert collect_sorted_rows(report) == [
        (1, 2, 2, 2, NOON),
        (2, 3, 0, 6, after(hours=1)),
    ]


def test_all_archive_jobs_read_collector_output(spark, tmp_path):
    archive_path, state_path = get_stream_paths(tmp_path)
    texts = [
        make_collector_event(eventId="a"),
        make_collector_event(eventId="rejected", name=""),
    ]
    feed = Feed(tmp_path, "ingest_requests").add(dict(request_id=1, event_texts=texts))
    collector.run_collector(spark, feed.path, archive_path, state_path)
    target = str(tmp_path / "warehouse")
    versions_path = str(tmp_path / "versions")
    loaded = warehouse.load_archive(spark, archive_path, target)
    assert loaded.batches() == [{"inserted": 1, "quarantined": 0}]

    feed.add(
        dict(
            request_id=2,
            event_texts=[make_collector_event(eventId="b", schemaVersion=2)],
        )
    )
    collector.run_collector(spark, feed.path, archive_path, state_path)
    reloaded = warehouse.reload_archive(spark, archive_path, target)
    assert collect_sorted_rows(reloaded, "events", "inserted") == [(1, 0), (1, 1)]
    assert (
        counts.watch_versions(
            spark, archive_path, versions_path, f"{versions_path}/state"
        ).total("alerts")
        == 2
    )


def test_extreme_values_are_preserved_exactly_or_quarantined(spark, tmp_path):
    text = r"\ud800 😀 \\ud800 1e5"
    payload = f'{{"big":{"9" * 43},"far":[1e400,-0.1E-2],"text":"{text}"}}'
    common_fields = (
        f'"name":"n","schemaVersion":1,"receivedAt":"forged","payload":{payload}'
    )
    ids = [r"\ud800", r"\uD801", "?", r"\ud83d\ude00"]
    texts = [f'{{"eventId":"{event_id}",{common_fields}}}' for event_id in ids]
    feed = Feed(tmp_path, "ingest_requests").add(dict(request_id=1, event_texts=texts))
    warehouse.collect_and_report(spark, feed.path, str(tmp_path))

    stored = warehouse.events_table(spark, f"{tmp_path}/warehouse").read().collect()
    payloads_by_id = {
        row.event_id: json.loads(row.payload, parse_float=Decimal) for row in stored
    }
    assert payloads_by_id == dict.fromkeys(
        "?😀", json.loads(payload, parse_float=Decimal)
    )
    quarantined = (
        warehouse.quarantine_table(spark, f"{tmp_path}/warehouse").read().collect()
    )
    assert {json.loads(row.broken_text)["eventId"] for row in quarantined} == {
        "\ud800",
        "\ud801",
    }


def test_quota_does_not_shuffle_payload_columns(spark, sample_dir):
    validated = gateway.validate_requests(
        read_table(spark, sample_dir, "ingest_requests")
    )
    usage = gateway.compute_quota_usage(
        validated, 40, literal_table(spark, [], "device_id string, used bigint")
    )
    shuffled_columns = set().union(
        *get_shuffled_columns(gateway.apply_quota(validated, usage))
    )
    assert "position" in shuffled_columns and not shuffled_columns & {
        "text",
        "fields",
        "event_texts",
    }


def test_gateway_and_server_share_a_lake_and_duplicates_count_once(spark, tmp_path):
    lake, state_path = get_stream_paths(tmp_path)
    browser_event = make_gateway_event(
        producerType="browser", occurredAt="2026-09-15T16:00:00Z"
    )
    server_event = make_gateway_event(producerType="server", insertId=None)
    feed = Feed(tmp_path, "ingest_requests").add(
        dict(
            request_id=1,
            route="gateway",
            event_texts=[browser_event],
            received_at=after(hours=-11),
        ),
        dict(request_id=2, route="gateway", event_texts=[browser_event, server_event]),
        dict(request_id=3, route="server", event_texts=[server_event] * 2),
    )
    expected = [(DAY, "browser", "viewed", 2, 1), (DAY, "server", "viewed", 2, 2)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                day_report.land_and_count(spark, feed.path, lake, state_path)
            )
            == expected
        )
    assert collect_sorted_rows(day_report.count_landed(spark, lake, DAY)) == expected
    assert len(read_json_lines(tmp_path / f"events/status=accepted/dt={DAY}")) == 3
