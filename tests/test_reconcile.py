from datetime import timedelta

from pyspark.sql.functions import col

from tallylake.reconcile import gaps, routing
from tallylake.sources.tables import literal_table, read_table
from tests.support import DAY, Feed, after, collect_sorted_rows, table


def test_tool_outage_does_not_affect_lake_and_resend_backfills_missing_events(
    spark, tmp_path
):
    lake_path, tool_path, state_path = (
        str(tmp_path / name) for name in ("lake", "tool", "state")
    )
    source = Feed(tmp_path, "lake_events").add(
        dict(event_id="lost", name="purchase"), {}
    )
    (tmp_path / "tool").write_text("a file where the tool should be")
    routes = routing.route_events(spark, source.path, lake_path, tool_path, state_path)
    assert routes.lake.total("to_lake") == 2

    (tmp_path / "tool").unlink()
    source.add(dict(event_id="sent", name="purchase"))
    routing.route_events(spark, source.path, lake_path, tool_path, state_path)
    assert collect_sorted_rows(
        routing.build_route_report(spark, lake_path, tool_path, state_path)
    ) == [(DAY, 3, 1, 1, 1)]

    tool_table = routing.tool_events_table(spark, tool_path)
    events_df = read_table(spark, str(tmp_path), "lake_events")
    assert gaps.reconcile_counts(events_df, tool_table.read()).first().day_missing == 1
    assert routing.resend_events(tool_table, events_df, [DAY + timedelta(days=1)]) == (
        1,
        1,
    )
    assert [routing.resend_events(tool_table, events_df, [DAY]) for _ in range(2)] == [
        (1, 2),
        (2, 2),
    ]
    assert gaps.reconcile_counts(events_df, tool_table.read()).first().day_missing == 0


def test_surplus_for_one_event_name_does_not_offset_loss_for_another(spark):
    events = [dict(name="a"), dict(name="b"), dict(name="c")]
    lake_df = table(
        spark, "lake_events", *events, dict(name="a", received_at=after(days=1))
    )
    tool_df = table(spark, "tool_events", *[dict(name="b")] * 3)
    assert collect_sorted_rows(
        gaps.reconcile_counts(lake_df, tool_df, DAY, ["a", "b"])
    ) == [
        (DAY, "a", 1, 0, 1, 1),
        (DAY, "b", 1, 3, -2, 1),
    ]


def test_daily_reconciliation_scans_all_partitions_unless_limited(spark, tmp_path):
    events = (dict(name="purchase", dt=DAY + timedelta(days=n)) for n in (0, -1, 5))
    Feed(tmp_path, "lake_events").add(*events)
    Feed(tmp_path, "tool_events").add()
    reports = (
        gaps.daily_reconciliation(spark, str(tmp_path), DAY, neighbours=n)
        for n in (None, 1)
    )
    assert [report.first().in_lake for report in reports] == [3, 2]


def test_data_loss_is_detected_at_next_scheduled_check(spark):
    cases = [(0, 1, 1), (0, 7, 7), (5, 7, 2), (7, 7, 7)]
    df = literal_table(spark, [case[:2] for case in cases], "day int, every int")
    assert (
        collect_sorted_rows(
            df.select("*", gaps.detection_delay(col("day"), col("every")))
        )
        == cases
    )
