from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallylake.outbox import policy, relay, upkeep
from tallylake.outbox.policy import EventRule
from tallylake.sources import topics
from tests.support import NOON, Feed, after, collect_sorted_rows, table


@pytest.fixture
def outbox_of(spark, tmp_path):
    def create_outbox(*rows):
        outbox = upkeep.outbox_table(spark, str(tmp_path / "outbox"))
        rows_with_ids = (dict(row, outbox_id=n) for n, row in enumerate(rows, 1))
        outbox.replace(table(spark, "event_outbox", *rows_with_ids))
        return outbox

    return create_outbox


def test_sweep_enqueues_stale_rows_once_and_leaves_others_unchanged(
    spark, tmp_path, outbox_of
):
    now = after(minutes=5, microseconds=1)
    outbox = outbox_of(
        dict(payload="first"), {}, {}, dict(created_at=now), dict(status="FAILED")
    )
    original_df = outbox.read()
    queue = upkeep.queue_table(spark, str(tmp_path / "queue"))

    def run_sweep():
        return collect_sorted_rows(
            upkeep.sweep_stale_rows(outbox, queue, now, batch_size=2),
            "outbox_id",
            "newly_queued",
        )

    assert run_sweep() == [(1, True), (2, True)]
    # Simulate a crash after the jobs were enqueued but before the outbox was updated.
    outbox.replace(original_df)
    assert [run_sweep(), run_sweep(), run_sweep()] == [
        [(1, False), (2, False)],
        [(3, True)],
        [],
    ]
    assert collect_sorted_rows(queue.read(), "job_id", "payload") == [
        ("outbox-1", "first"),
        ("outbox-2", "{}"),
        ("outbox-3", "{}"),
    ]
    final_rows = collect_sorted_rows(outbox.read())
    assert {row[5] for row in final_rows[:3]} == {"ENQUEUED"} and final_rows[
        3:
    ] == collect_sorted_rows(original_df)[3:]


def test_status_merge_is_idempotent_and_preserves_terminal_statuses(spark, outbox_of):
    outbox = outbox_of({}, {}, {}, {}, dict(status="FAILED"))
    responses = {
        1: [500, 200, 404],
        2: [404, 200],
        3: [500] * 5 + [200],
        4: [None] * 4,
        5: [200],
    }
    attempts = [
        dict(outbox_id=n, http_status=status)
        for n in responses
        for status in responses[n]
    ]
    records = [*attempts, *(dict(outbox_id=n, step="enqueue") for n in responses)]
    log_df = table(
        spark, "delivery_log", *(dict(r, record_seq=n) for n, r in enumerate(records))
    )
    rows_without_status = collect_sorted_rows(outbox.read().drop("status"))

    assert [upkeep.merge_statuses(outbox, log_df.union(log_df)) for _ in range(2)] == [
        4,
        0,
    ]
    statuses = [
        status
        for _, status in collect_sorted_rows(outbox.read(), "outbox_id", "status")
    ]
    assert statuses == ["COMPLETED", "FAILED", "FAILED", "ENQUEUED", "FAILED"]
    assert collect_sorted_rows(outbox.read().drop("status")) == rows_without_status


def test_purge_deletes_only_completed_rows_past_retention(outbox_of):
    recent_row = dict(status="COMPLETED", updated_at=after(days=1))
    outbox = outbox_of(dict(status="COMPLETED"), recent_row, dict(status="FAILED"), {})
    assert [
        upkeep.purge_completed_rows(outbox, after(days=3), timedelta(days=2))
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(outbox.read(), "outbox_id") == [(2,), (3,), (4,)]


def test_relay_publishes_new_rows_without_duplicates(spark, tmp_path):
    outbox_feed = Feed(tmp_path, "event_outbox").add(
        dict(outbox_id=1), dict(outbox_id=1)
    )
    args = [spark, outbox_feed.path, str(tmp_path / "topic"), str(tmp_path / "state")]
    assert relay.run_relay(*args).total("published") == 1
    outbox_feed.add(dict(outbox_id=1), dict(outbox_id=2))
    assert relay.run_relay(*args).total("published") == 1
    assert collect_sorted_rows(relay.topic_table(spark, args[2]).read()) == [
        (1, "1", '{"code":"1","outboxId":1}'),
        (2, "1", '{"code":"1","outboxId":2}'),
    ]


def test_relay_retries_batch_rejected_by_broker(spark, tmp_path, monkeypatch):
    outbox_feed = Feed(tmp_path, "event_outbox").add(dict(outbox_id=1))
    args = [spark, outbox_feed.path, "kafka://broker/orders", str(tmp_path / "state")]
    mock_publish = Mock(side_effect=[OSError("refused"), None])
    monkeypatch.setattr(topics, "publish", mock_publish)
    with pytest.raises(StreamingQueryException):
        relay.run_relay(*args)
    relay.run_relay(*args)
    sent_batches = [
        collect_sorted_rows(call.args[0], "key", "value")
        for call in mock_publish.call_args_list
    ]
    assert sent_batches == [[("1", '{"code":"1","outboxId":1}')]] * 2


def test_replay_rereads_all_records_without_duplicating_receipts(spark, tmp_path):
    delivery_log = Feed(tmp_path, "delivery_log")
    consumer_path = str(tmp_path / "consumer")
    delivery_log.add(
        dict(record_seq=9, outbox_id=1, http_status=200),
        dict(record_seq=8, outbox_id=3),
    )
    delivery_log.add(
        dict(record_seq=1, outbox_id=1, http_status=204, logged_at=after(seconds=1)),
        dict(record_seq=2, outbox_id=2, http_status=200),
    )
    assert relay.consume(spark, delivery_log.path, consumer_path, max_files=1) == (
        1,
        4,
        2,
    )
    assert relay.consume(spark, delivery_log.path, consumer_path) == (1, 0, 2)
    relay.rewind(spark, consumer_path)
    assert relay.consume(spark, delivery_log.path, consumer_path) == (2, 4, 2)
    assert collect_sorted_rows(
        relay.receipts_table(spark, consumer_path).read().drop("pass_no")
    ) == [
        (1, 1, after(seconds=1), 4),
        (2, 2, NOON, 2),
    ]


def test_dedup_key_escapes_separator_to_avoid_collisions(spark):
    joined_parts, split_parts = (
        [lit(part) for part in parts] for parts in (["E", "a:b"], ["E", "a", "b"])
    )
    keys_df = spark.range(1).select(
        policy.dedup_key(*joined_parts), policy.dedup_key(*split_parts)
    )
    assert collect_sorted_rows(keys_df) == [("E:a%3Ab", "E:a:b")]


@pytest.mark.parametrize(
    "extra, complaint",
    [
        (EventRule(["job"], "order-placed"), "share the queue"),
        (EventRule([], "own"), "no publisher"),
    ],
)
def test_rejects_invalid_policy(spark, sample_dir, extra, complaint):
    with pytest.raises(policy.PolicyError, match=complaint):
        policy.queue_policy_check(spark, sample_dir, {**policy.POLICY, "Extra": extra})
