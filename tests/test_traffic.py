import random
from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from tallylake.sources.tables import literal_table
from tallylake.traffic import contention, features, load, retries, rollout, servers
from tests.support import NOON, after, collect_sorted_rows, get_shuffled_columns, table

CLIENT_SCHEMA = "platform string, channel string, app_version string"


def test_default_rules_differ_from_legacy_rules_in_three_cases(spark):
    versions = "2.8.0 2.9.0 3.0.0 3.2.0 3.4.0 3.5.0 3.8.0 4.0.0 4.7.0 5.0.0".split()
    clients_df = literal_table(
        spark, product(features.PLATFORMS, features.CHANNELS, versions), CLIENT_SCHEMA
    )
    legacy_rules_df = features.build_rule_table(spark, features.LEGACY_RULES)
    diff_df = features.compare_rules(
        clients_df, legacy_rules_df, features.build_rule_table(spark)
    )
    assert collect_sorted_rows(
        diff_df, "feature", *clients_df.columns, "table_allows"
    ) == [
        ("biometricLogin", "android", "beta", "3.4.0", True),
        ("inAppPurchase", "android", "internal", "3.8.0", True),
        ("inAppPurchase", "ios", "internal", "3.8.0", True),
    ]


def test_feature_flags_support_custom_features_and_platforms(spark):
    rules = [("voiceSearch", "tv", "2.0.1", None), ("voiceSearch", "tv", "1", ["lab"])]
    clients = [
        ("tv", None, "2.0.1"),
        ("tv", None, "2"),
        ("tv", "lab", "2"),
        ("tv", "lab", "x"),
    ]
    flags_df = features.with_feature_flags(
        literal_table(spark, clients, CLIENT_SCHEMA),
        features.build_rule_table(spark, rules),
    )
    flag_by_client = {row[:3]: row.voice_search for row in flags_df.collect()}
    assert [flag_by_client[client] for client in clients] == [True, False, True, None]


def test_feature_flags_reject_unparseable_rule_version(spark):
    rules_df = features.build_rule_table(spark, [("a", "ios", "v1", None)])
    with pytest.raises(ValueError):
        features.with_feature_flags(literal_table(spark, [], CLIENT_SCHEMA), rules_df)


def test_feature_flags_and_rule_comparison_scale_to_thousands_of_rules(spark):
    rules = [(f"feature{n % 10}", f"tv-{n // 10}", f"1.{n}", None) for n in range(5000)]
    clients_df = literal_table(
        spark, [("tv-0", None, "1.2"), ("tv-499", "beta", "1.4999")], CLIENT_SCHEMA
    )
    flags_df = features.with_feature_flags(
        clients_df, features.build_rule_table(spark, rules)
    )
    assert [row[4:] for row in collect_sorted_rows(flags_df)] == [
        (True,) * 3 + (False,) * 7,
        (True,) * 10,
    ]
    rule_dfs = (
        features.build_rule_table(spark, rule_set) for rule_set in (rules[:-1], rules)
    )
    diff_df = features.compare_rules(clients_df, *rule_dfs)
    assert collect_sorted_rows(diff_df, "platform", "feature") == [
        ("tv-499", "feature9")
    ]


def test_invalid_proposal_counts_distinct_calls_between_minimum_versions(spark):
    proposals = [
        ("late", "ios", "4.7", "4.10", ["beta"]),
        ("plain", "ios", "1", None, None),
    ]
    call_versions = [
        (1, "4.7.0"),
        (1, "4.9.0"),
        (2, "4.9.9"),
        (3, "4.10.0"),
        (4, "4.6.9"),
        (5, "4.8"),
    ]
    client = dict(platform="ios", channel="beta")
    calls = (
        dict(client, call_id=call_id, app_version=version)
        for call_id, version in call_versions
    )
    log_df = table(spark, "request_log", *calls)
    faults_df = rollout.check_proposals(
        literal_table(spark, proposals, rollout.PROPOSAL_SCHEMA), log_df
    )
    assert collect_sorted_rows(faults_df, "channel", "fault", "calls") == [
        ("beta", "early_above_general", 2),
        ("internal", "channel_missing", 0),
    ]


def test_fixed_backoff_has_zero_spread_regardless_of_attempt_latency(spark):
    rows = []
    for call_id, latency in enumerate([5.0, 250.0, 3000.0, 30_000.0, 7.0]):
        outcome, end_offset_ms = (
            ("rejected", 0) if latency == 7 else ("timeout", latency)
        )
        rows.append(dict(call_id=call_id, latency_ms=latency, outcome=outcome))
        rows.append(
            dict(
                call_id=call_id,
                attempt_no=2,
                arrived_at=after(milliseconds=end_offset_ms + 100),
            )
        )
    profile_df = retries.compute_backoff_profile(table(spark, "request_log", *rows))
    assert collect_sorted_rows(profile_df) == [(None, 2, 5, 100, 100, 100, 0)]


def test_retry_storms_merge_contiguous_calls_and_exclude_isolated_failures(spark):
    log_df = table(
        spark,
        "request_log",
        dict(call_id=1, latency_ms=30.0, outcome="timeout"),
        dict(
            call_id=2,
            arrived_at=after(milliseconds=9),
            latency_ms=500.0,
            outcome="rejected",
        ),
        dict(call_id=3, arrived_at=after(milliseconds=30), outcome="rejected"),
        dict(
            call_id=3,
            attempt_no=2,
            arrived_at=after(seconds=1),
            latency_ms=0.5,
            outcome="ok",
        ),
        dict(call_id=4, latency_ms=9000.0, outcome="ok"),
        dict(call_id=5, arrived_at=after(microseconds=1_000_501), outcome="rejected"),
    )
    assert collect_sorted_rows(retries.detect_retry_storms(log_df)) == [
        (NOON, 1000.5, 3, 2, 4, 2, 1, 2)
    ]


def test_request_adds_load_to_every_minute_it_spans(spark):
    long_request = dict(call_id=1, arrived_at=after(seconds=50), latency_ms=150_000.0)
    short_request = dict(
        call_id=2, arrived_at=after(minutes=2), latency_ms=1.0, outcome="timeout"
    )
    unmeasured_request = dict(call_id=3, arrived_at=after(minutes=9), latency_ms=-1.0)
    log_df = table(
        spark, "request_log", long_request, short_request, unmeasured_request
    )
    assert collect_sorted_rows(contention.compute_load_by_minute(log_df)) == [
        (after(minutes=0), 1, 0, 1, 10_000_000, 0),
        (after(minutes=1), 0, 0, 1, 60_000_000, 0),
        (after(minutes=2), 1, 0, 2, 60_001_000, 1000),
        (after(minutes=3), 0, 0, 1, 20_000_000, 0),
        (after(minutes=9), 1, 1, 0, 0, 0),
    ]


def test_request_longer_than_one_day_counts_for_full_duration(spark):
    export_request = dict(
        call_id=0, label="report.export", latency_ms=25 * 3_600_000.0, outcome="timeout"
    )
    wasted_us_rows = collect_sorted_rows(
        contention.compute_load_by_minute(table(spark, "request_log", export_request)),
        "wasted_us",
    )
    assert wasted_us_rows == [(60_000_000,)] * 25 * 60

    latency_by_hour = {-1: 4.0, 0: 40.0, 24: 50.0, 25: 6.0}
    light_requests = (
        dict(call_id=hour + 9, arrived_at=after(hours=hour), latency_ms=latency)
        for hour, latency in latency_by_hour.items()
    )
    log_df = table(spark, "request_log", export_request, *light_requests)
    assert collect_sorted_rows(contention.compute_latency_by_contention(log_df)) == [
        (None, False, 2, 6.0, 6.0, 6.0),
        (None, True, 2, 50.0, 50.0, 50.0),
    ]


def test_worker_stays_busy_after_client_timeout(spark):
    log_df = table(
        spark, "request_log", dict(call_id=1, outcome="timeout"), dict(call_id=2)
    )
    work_df = table(
        spark,
        "server_work",
        dict(call_id=1, started_at=after(seconds=30), finished_at=after(seconds=90)),
        dict(call_id=2, started_at=NOON, finished_at=after(seconds=60)),
        dict(call_id=3, started_at=NOON, finished_at=after(seconds=-1)),
    )
    assert collect_sorted_rows(
        servers.compute_utilisation_by_minute(work_df, log_df)
    ) == [
        (1, 2, NOON, 3, 1, 2, 90_000_000, 30_000_000, 0.75),
        (1, 2, after(minutes=1), 0, 0, 1, 30_000_000, 30_000_000, 0.25),
    ]
    assert collect_sorted_rows(servers.compute_queue_waits(work_df, log_df)) == [
        (1, 3, 2, 30_000, 30_000, 30_000, 0.2)
    ]


def test_exact_percentiles_deduplicate_only_once(sliced_spark, odd_dir):
    shuffles = get_shuffled_columns(load.latency_percentiles(sliced_spark, odd_dir))
    assert shuffles and not any("call_id" in columns for columns in shuffles)


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(3)
    latencies_by_label = {
        "busy": [rng.lognormvariate(3, 1) for _ in range(120_000)],
        None: [4.0, 1.0, 2.0],
    }
    rows = [
        dict(label=label, latency_ms=ms)
        for label in latencies_by_label
        for ms in latencies_by_label[label]
    ]
    rows += [
        dict(label="busy", latency_ms=ms) for ms in (None, float("nan"), float("inf"))
    ]
    percentile_rows = load.estimate_latency_percentiles(
        table(spark, "request_log", *rows).repartition(16)
    ).collect()
    assert len(percentile_rows) == 2
    for row in percentile_rows:
        values = sorted(latencies_by_label[row.label])
        assert (row.measured, row.worst) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert bisect_left(values, estimate) < bisect_right(values, estimate)
            rank_error = abs(bisect_right(values, estimate) - quantile * len(values))
            assert rank_error <= 0.002 * len(values) + 1
