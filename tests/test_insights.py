import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when, xxhash64

from tallylake.defaults import LAST_DUMP_AT
from tallylake.functions.clock import timestamp_lit
from tallylake.insights import logistic, predictions, sketches
from tallylake.orders.versions import read_snapshot_and_changes
from tallylake.sources.tables import read_table
from tests.support import DAY, after, collect_sorted_rows, run_sql, table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def larger_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_active_user_estimates_are_accurate_and_invariant_to_duplicates_and_order(
    spark,
):
    offsets = lit([0, 1, 6, 7, 20])[(col("id") % 5).cast("int")]
    events = spark.range(400_000).select(
        date_add(lit(DAY), offsets).alias("dt"),
        when(offsets < 20, xxhash64("id") % 80_000).cast("string").alias("user_id"),
        lit("").alias("session_id"),
    )
    users_by_day = events.toPandas().dropna().groupby("dt").user_id.agg(set).to_dict()
    estimates = collect_sorted_rows(sketches.estimate_active_users(events))
    assert len(estimates) == 5
    for day, row_count, daily, sessions, weekly in estimates:
        weekly_users = set().union(
            *(users_by_day.get(day - timedelta(days=n), ()) for n in range(7))
        )
        assert (row_count, sessions) == (80_000, 1)
        assert daily == pytest.approx(len(users_by_day.get(day, ())), rel=0.03)
        assert weekly == pytest.approx(len(weekly_users), rel=0.03)
    recomputed = collect_sorted_rows(
        sketches.estimate_active_users(events.union(events.limit(9000)).repartition(7))
    )
    assert [row[2:] for row in recomputed] == [row[2:] for row in estimates]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 300, "hot")
        .when(bucket < 310, "")
        .when(bucket < 314, "nearly")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(300_000).select(
        value.alias("a"), when(bucket == 0, "only").alias("b")
    )
    frequent_values = collect_sorted_rows(sketches.find_frequent_values(df, ["a", "b"]))
    assert frequent_values == [
        ("a", "", pytest.approx(3000, abs=600), 300_000),
        ("a", "hot", pytest.approx(90_000, abs=600), 300_000),
        ("b", "only", 300, 300),
    ]


def test_logistic_fit_recovers_known_weights(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"x": rng.uniform(0, 4, 40_000), "kind": rng.choice(["a", "b"], 40_000)}
    )
    pdf["truth"] = 1 / (1 + np.exp(3 - 0.8 * pdf.x - (pdf.kind == "a")))
    pdf["label"] = rng.random(len(pdf)) < pdf.truth
    df = spark.createDataFrame(pdf)
    is_a = (col("kind") == "a").cast("double")
    features = [logistic.Feature(col("x"), 0.25), logistic.Feature(is_a, 1)]
    error = F.abs(logistic.fit(df, features, "label") - col("truth"))
    assert df.agg(F.max(error)).first()[0] < 0.02


def test_cancel_risk_outperforms_amount_baseline_and_is_calibrated(spark, larger_dir):
    sql = """
        SELECT order_id, amount, coalesce((
            SELECT arg_max(c.status, change_seq) = 'CANCELED' FROM order_changes c
            WHERE c.order_id = s.order_id AND logged_at > TIMESTAMP '2026-09-16 15:00:00'
        ), false) AS truth
        FROM order_snapshot s WHERE status = 'PAID'
    """
    scored = predictions.order_cancel_risk(spark, larger_dir).toPandas()
    pdf = scored.merge(
        run_sql(sql, larger_dir).to_pandas(), how="outer", validate="1:1"
    )
    assert (pdf.canceled == pdf.truth).all() and pdf.risk.between(0, 1).all()
    assert area_under_roc(pdf.risk, pdf.truth) > area_under_roc(pdf.amount, pdf.truth)
    assert pdf.risk.mean() == pytest.approx(pdf.truth.mean(), abs=0.02)


def test_order_label_does_not_leak_into_its_own_risk(spark, sample_dir):
    snapshot, changes = read_snapshot_and_changes(spark, sample_dir)
    original = collect_sorted_rows(
        predictions.predict_cancel_risk(snapshot, changes, LAST_DUMP_AT)
    )
    order_id, _, risk = next(row for row in original if not row[1])
    cancellation = dict(
        change_seq=2**60, order_id=order_id, status="CANCELED", logged_at=after(days=1)
    )
    changes = changes.union(table(spark, "order_changes", cancellation))
    updated = collect_sorted_rows(
        predictions.predict_cancel_risk(snapshot.repartition(3), changes, LAST_DUMP_AT)
    )
    assert (order_id, True, risk) in updated
    assert len(set(updated) - set(original)) > len(updated) / 2


def test_propensity_outperforms_referrer_baseline_on_holdout_sessions(
    spark, larger_dir
):
    sql = """
        WITH sessions AS (
            SELECT session_id, min(received_at) AS started_at, bool_or(name = 'purchase') AS truth,
                first(referrer ORDER BY received_at, event_id) AS referrer,
                bool_or(name = 'purchase') FILTER (received_at < '2026-09-14 15:00:00') AS learned
            FROM lake_events WHERE session_id IS NOT NULL GROUP BY session_id
        )
        SELECT session_id, started_at, truth,
            coalesce(avg(CAST(learned AS INTEGER)) OVER (PARTITION BY referrer), 0) AS baseline
        FROM sessions QUALIFY learned IS NULL
    """
    scored = predictions.session_purchase_propensity(spark, larger_dir).toPandas()
    pdf = scored.merge(
        run_sql(sql, larger_dir).to_pandas(), how="outer", validate="1:1"
    )
    assert (pdf.purchased == pdf.truth).all() and pdf.propensity.between(0, 1).all()
    assert area_under_roc(pdf.propensity, pdf.truth) > area_under_roc(
        pdf.baseline, pdf.truth
    )
    assert pdf.propensity.mean() == pytest.approx(pdf.truth.mean(), abs=0.06)


def test_propensity_outperforms_referrer_baseline_at_high_cardinality(spark):
    rng, size = np.random.default_rng(6), 60_000
    pdf = pd.DataFrame(
        rng.integers(0, [200, 20], (size, 2)), columns=["referrer", "device"]
    )
    odds = np.exp(rng.normal(-2, 1, 200)[pdf.referrer] + pdf.device / 20)
    pdf["name"] = np.where(rng.random(size) < odds / (1 + odds), "purchase", "search")
    pdf["session_id"], is_holdout = pdf.index.astype(str), pdf.index % 4 == 0
    pdf["day"] = np.where(is_holdout, 1, -2)
    received_at = timestamp_lit(predictions.PROPENSITY_CUTOFF) + col("day") * lit(
        timedelta(days=1)
    )
    last_events = spark.createDataFrame(pdf).withColumns(
        {"received_at": received_at, "event_id": lit("b"), "duration_ms": lit(None)}
    )
    events = last_events.union(
        last_events.withColumns({"event_id": lit("a"), "name": lit("page_view")})
    )

    scored = predictions.predict_purchase_propensity(
        events, predictions.PROPENSITY_CUTOFF
    ).toPandas()
    purchase_rates = (pdf.name == "purchase")[~is_holdout].groupby(pdf.referrer).mean()
    baseline = scored.merge(pdf).referrer.map(purchase_rates)
    model_auc, baseline_auc = (
        area_under_roc(x, scored.purchased) for x in (scored.propensity, baseline)
    )
    assert model_auc > baseline_auc > 0.7


def test_extreme_order_ages_and_amounts_get_distinct_risks(spark, sample_dir):
    snapshot, changes = read_snapshot_and_changes(spark, sample_dir)
    outliers = [dict(order_id=-n, created_at=after(days=-40 * n)) for n in (1, 2)]
    outliers += [dict(order_id=-n, amount=2**n) for n in (50, 60)]
    snapshot = snapshot.union(table(spark, "order_snapshot", *outliers))
    risks = predictions.predict_cancel_risk(snapshot, changes, LAST_DUMP_AT).where(
        "order_id < 0"
    )
    assert len(set(collect_sorted_rows(risks, "risk"))) == 4


def test_purchases_after_cutoff_do_not_leak_into_propensity(spark, sample_dir):
    events = read_table(spark, sample_dir, "lake_events")
    cutoff = predictions.PROPENSITY_CUTOFF
    purchase_columns = {
        "name": lit("purchase"),
        "received_at": timestamp_lit(after(days=9)),
    }
    future_purchases = events.withColumns(purchase_columns)
    original, updated = (
        collect_sorted_rows(
            predictions.predict_purchase_propensity(df, cutoff),
            "session_id",
            "propensity",
        )
        for df in (events, events.union(future_purchases))
    )
    assert original and updated == original


def test_forecast_outperforms_seasonal_naive_baseline(spark, larger_dir):
    sql = """
        SELECT date_trunc('hour', received_at) AS start, count(*) AS n
        FROM lake_events GROUP BY start
    """
    counts = {row["start"]: row["n"] for row in run_sql(sql, larger_dir).to_pylist()}
    hours = [predictions.FORECAST_START + timedelta(hours=n) for n in range(-24, 48)]
    series = np.array([counts.get(hour, 0) for hour in hours])
    starts, actual, expected, shortfall = zip(
        *collect_sorted_rows(predictions.hourly_volume_forecast(spark, larger_dir))
    )
    assert list(starts) == hours[24:] and list(actual) == list(series[24:])
    assert np.allclose(np.subtract(expected, actual), shortfall) and min(expected) >= 0
    assert np.abs(shortfall).sum() < np.abs(np.tile(series[:24], 2) - actual).sum()


def test_forecast_ignores_historical_spike_and_reports_current_shortfall(spark):
    steady = [
        dict(received_at=after(hours=-n))
        for n in range(1, 24 * 5 + 1)
        for _ in range(3)
    ]
    spike = [dict(received_at=after(hours=-24))] * 500
    events = table(
        spark, "lake_events", *steady, *spike, *[dict(received_at=after(hours=1))] * 9
    )
    assert collect_sorted_rows(
        predictions.forecast_volume(events, after(hours=0), hours=2)
    ) == [
        (after(hours=0), 0, 3.0, 3.0),
        (after(hours=1), 9, 3.0, -6.0),
    ]


def test_forecast_has_no_lookback_limit(spark):
    events = table(spark, "lake_events", *[dict(received_at=after(weeks=-60))] * 4)
    forecast = predictions.forecast_volume(events, after(hours=0), hours=1)
    assert collect_sorted_rows(forecast, "actual", "expected") == [(0, 4.0)]
