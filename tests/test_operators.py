"""Test operators against brute-force results, with and without slicing of skewed groups."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tallylake.operators import running
from tallylake.operators.asof import asof_join
from tallylake.operators.batching import assign_batches
from tallylake.operators.inversions import count_inversions, count_inversions_per_list
from tallylake.operators.joins import KeyFilter
from tallylake.operators.peaks import sliding_peak
from tallylake.operators.percentiles import compute_exact_percentiles
from tallylake.operators.quotas import allocate_quota
from tallylake.operators.slices import slice_skewed_groups
from tallylake.operators.turns import assign_rounds
from tallylake.sources.tables import literal_table
from tests.support import NOON, after, collect_sorted_rows


@pytest.fixture(params=["spark", "sliced_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rng():
    return random.Random(7)


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"])


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_skewed_group_is_split_into_small_ordered_slices(sliced_spark):
    df = sliced_spark.range(3000).withColumn("key", when(col("id") >= 1000, col("id")))
    sliced_df, last_slice = slice_skewed_groups(df, ["key"], ["id"], "slice")
    slice_ids = [
        slice_id for _, slice_id in collect_sorted_rows(sliced_df, "id", "slice")
    ]
    hot_slices = slice_ids[:1000]
    cold_slices = slice_ids[1000:]
    assert hot_slices == sorted(hot_slices) and hot_slices[-1] == last_slice > 50
    assert max(map(hot_slices.count, set(hot_slices))) < 100
    assert set(cold_slices) == {None}


def test_running_columns_match_window_function_semantics(session, rng):
    mostly_null = [*range(-9, 9), *[None] * 160]
    data = [(generate_skewed_key(rng), n, rng.choice(mostly_null)) for n in range(600)]
    result_df = running.with_window_columns(
        literal_table(
            session, rng.sample(data, len(data)), "key string, n int, value int"
        ),
        ["key"],
        ["n"],
        total=running.total("value"),
        least=running.least("value"),
        greatest=running.running_max("value"),
        latest=running.latest("value"),
        previous=running.lag_value("n"),
        following=running.lead_value("n"),
    )
    expected = []
    for group in group_rows(data).values():
        padded_ids = [None, *(n for n, _ in group), None]
        for index, (n, _) in enumerate(group):
            seen = [value for _, value in group[: index + 1] if value is not None]
            aggregates = (
                (sum(seen), min(seen), max(seen), seen[-1]) if seen else (None,) * 4
            )
            expected.append((n, *aggregates, padded_ids[index], padded_ids[index + 2]))
    assert collect_sorted_rows(result_df.drop("key", "value")) == sorted(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_within_tolerance(session, rng, forward):
    left, right = (
        [
            (generate_skewed_key(rng), after(seconds=rng.randrange(400)), n)
            for n in range(250)
        ]
        for _ in "lr"
    )
    schema = "key string, at timestamp_ntz, id int"
    tolerance = timedelta(seconds=3)
    input_dfs = (literal_table(session, rows, schema) for rows in (left, right))
    result_df = asof_join(
        *input_dfs, ["key"], "at", "at", tolerance, forward, tie_break=["id"]
    )

    def find_nearest_id(key, ts):
        distances = [
            (t - ts if forward else ts - t, -n) for k, t, n in right if key and k == key
        ]
        candidates = [
            pair for pair in distances if timedelta(0) <= pair[0] <= tolerance
        ]
        return -min(candidates)[1] if candidates else None

    assert collect_sorted_rows(result_df, "id", "match.id") == [
        (n, find_nearest_id(key, ts)) for key, ts, n in left
    ]


def test_percentiles_are_observed_values(session, rng):
    data = [(generate_skewed_key(rng), float(rng.randrange(300))) for _ in range(800)]
    data += [("even", float(n)) for n in (1, 2, 3, 4)] + [
        ("unmeasured", None),
        ("hot", None),
    ]
    percentiles = {"p0": 0, "p50": 50, "p999": 99.9, "p100": 100}
    df = literal_table(session, data, "key string, value double")
    actual = group_rows(
        compute_exact_percentiles(df, ["key"], "value", percentiles).collect()
    )
    for key, group in group_rows(data).items():
        values = sorted(value for (value,) in group if value is not None)
        n = len(values)
        expected = (
            values[min(n - 1, int(p / 100 * n))] if n else 0
            for p in percentiles.values()
        )
        assert actual[key] == [(n, *expected)]
    assert actual["even"] == [(4, 1, 3, 4, 4)]


def test_sliding_peak_window_end_is_exclusive(spark):
    timestamps = [
        (after(milliseconds=ms),) for ms in (0, 1, 2, 10, 50, 51, 52, 53, 200)
    ]
    df = literal_table(spark, timestamps, "at timestamp_ntz")
    width = timedelta(milliseconds=10)
    assert collect_sorted_rows(sliding_peak(df, [], "at", width)) == [
        (9, 4, after(milliseconds=50))
    ]
    assert collect_sorted_rows(sliding_peak(df.limit(0), [], "at", width)) == [
        (0, 0, None)
    ]


def test_sliding_peak_spans_time_bucket_boundaries(spark, rng):
    width = timedelta(microseconds=3)
    data = [(n % 40, after(microseconds=rng.randrange(292, 308))) for n in range(800)]
    df = literal_table(spark, data, "key int, at timestamp_ntz")
    expected = []
    for key, group in sorted(group_rows(data).items()):
        window_counts = {
            start: sum(start <= t < start + width for (t,) in group)
            for (start,) in group
        }
        start = max(sorted(window_counts), key=window_counts.get)
        expected.append((key, len(group), window_counts[start], start))
    assert collect_sorted_rows(sliding_peak(df, ["key"], "at", width)) == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3), min_size=1))
)
def test_inversion_kernel_counts_each_list_independently(lists):
    actual = count_inversions_per_list(
        pa.array([[0], *lists], pa.list_(pa.int64()))[1:]
    ).to_pylist()
    assert actual == [
        sum(a > b for a, b in combinations(values, 2)) for values in lists
    ]


@pytest.mark.parametrize("distinct_values", [3, 10_000])
def test_inversion_count_matches_pairwise_comparison(session, rng, distinct_values):
    data = [
        (generate_skewed_key(rng), n, rng.randrange(distinct_values))
        for n in range(900)
    ]
    df = literal_table(
        session, rng.sample(data, len(data)), "key string, n int, value int"
    )
    assert group_rows(count_inversions(df, ["key"], "n", "value").collect()) == {
        key: [(len(group), sum(a[1] > b[1] for a, b in combinations(group, 2)))]
        for key, group in group_rows(data).items()
    }


@pytest.mark.parametrize("count", [1, 81, 700])
def test_assign_batches_matches_sequential_buffer(session, rng, count):
    offsets = accumulate(rng.choice([0, 0, 1, 1, 3]) for _ in range(count))
    data = [
        (n, after(seconds=offset), rng.choice([1, 1, 1, 2, 7]))
        for n, offset in enumerate(offsets)
    ]
    max_size, max_age = 5, timedelta(seconds=3)
    expected = []
    batch_start = NOON
    batch_size = max_size
    for n, ts, size in data:
        if batch_size >= max_size or ts >= batch_start + max_age:
            expected.append([])
            batch_start, batch_size = ts, 0
        expected[-1].append((n,))
        batch_size += size
    df = literal_table(
        session, rng.sample(data, count), "n int, at timestamp_ntz, size int"
    )
    batched_df = assign_batches(df, "at", ["n"], "size", max_size, max_age)
    assert (
        list(group_rows(collect_sorted_rows(batched_df, "batch", "n")).values())
        == expected
    )


def test_assign_rounds_matches_sequential_queue(session, rng):
    pending = {
        n: rng.choice([0, 0, 1, 2, 9, 60, 61, 400])
        for n in rng.sample(range(5000), 500)
    }
    df = literal_table(session, pending.items(), "id bigint, ready bigint")
    expected = []
    for round_num in range(500):
        for row_id in sorted(
            n for n, ready_round in pending.items() if ready_round <= round_num
        )[:7]:
            expected.append((row_id, round_num))
            del pending[row_id]
    assert collect_sorted_rows(
        assign_rounds(df, "id", "ready", 7), "id", "turn"
    ) == sorted(expected)


def test_allocate_quota_accounts_for_prior_usage(spark):
    demands = [(None, 1, 2), (None, 2, 2), (None, 3, 0), ("a", 4, 9)]
    demand_df = literal_table(spark, demands, "key string, n int, demand bigint")
    usage_df = literal_table(spark, [(None, 2), ("idle", 1)], "key string, used bigint")
    allocated_df = allocate_quota(demand_df, ["key"], ["n"], "demand", 5, usage_df)
    assert collect_sorted_rows(allocated_df, "n", "left", "granted") == [
        (1, 3, 2),
        (2, 1, 1),
        (3, 0, 0),
        (4, 5, 5),
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (10, False)])
def test_key_filter_broadcasts_only_within_size_limit(spark, limit, is_broadcast):
    keys_df = literal_table(spark, [(3,), (3,), (None,), (70,)], "id bigint")
    df = literal_table(spark, [(None,), (1,), (3,), (5,)], "id bigint")
    key_filter = KeyFilter(keys_df, ["id"], max_broadcast_bytes=limit)
    matched_df = key_filter.matches(df)
    assert collect_sorted_rows(matched_df) == [(None,), (3,)]
    assert collect_sorted_rows(key_filter.candidates(df)) == collect_sorted_rows(
        matched_df
    ) + ([] if is_broadcast else [(5,)])
    assert (
        "broadcast" in matched_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
