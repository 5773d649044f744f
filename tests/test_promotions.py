from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tallylake.plans.scans import get_scan_metrics
from tallylake.promotions import benefits, discounts
from tests.support import NOON, Feed, after, collect_sorted_rows, table

CONDITION = {1: 10_000}


@pytest.fixture
def items(spark):
    return spark.range(500).select(
        col("id").alias("item_id"), expr("5000 + 20 * id AS price")
    )


@pytest.fixture
def links(spark, tmp_path):
    return lambda: discounts.link_table(spark, str(tmp_path))


def test_reevaluation_skips_concurrent_run_and_is_idempotent(items, links):
    first_writer, concurrent_writer = links(), links()
    assert discounts.reevaluate_links(first_writer, items, CONDITION, NOON) == (
        250,
        False,
    )
    assert discounts.reevaluate_links(concurrent_writer, items, CONDITION, NOON) == (
        0,
        True,
    )
    assert discounts.reevaluate_links(links(), items, CONDITION, NOON) == (0, False)
    assert links().read().count() == 250


def test_failed_run_does_not_block_next_run(items, links):
    failing_df = items.withColumn("price", col("price") / (col("item_id") - 499))
    with pytest.raises(PySparkException):
        discounts.reevaluate_links(links(), failing_df, CONDITION, NOON)
    assert discounts.reevaluate_links(links(), items, CONDITION, NOON) == (250, False)


def test_deduplication_keeps_earliest_link(spark, links):
    duplicates = [dict(condition_id=1, created_at=after(days=n)) for n in (2, 1, 1)]
    catalog_df = table(spark, "catalog_items", dict(item_id=7, discounts=duplicates))
    links().replace(discounts.explode_catalog_links(catalog_df))
    assert collect_sorted_rows(discounts.deduplicate_links(links())) == [
        (1, 3, 1, 2, 1, 3)
    ]
    assert collect_sorted_rows(links().read()) == [(7, 1, after(days=1))]


def test_consumption_is_additive_across_adjacent_periods(spark, odd_dir):
    may, june, july = (datetime(2026, month, 1) for month in (5, 6, 7))
    periods = ((may, june), (june, july), (may, july))
    reports = (
        benefits.benefit_consumption_period(spark, odd_dir, *period)
        for period in periods
    )
    first, second, combined = (
        dict(collect_sorted_rows(report, "benefit_id", "consumed"))
        for report in reports
    )
    assert combined == {
        benefit_id: first[benefit_id] + second[benefit_id] for benefit_id in first
    }


def test_query_variants_scan_payments_once_and_monthly_partitions_are_pruned(
    spark, tmp_path
):
    Feed(tmp_path, "benefits").add(*({"benefit_id": n} for n in range(10)))
    payments_feed = Feed(tmp_path, "payments")
    for month in (5, 6, 7):
        paid_at = datetime(2026, month, 1)
        payments_feed.add(
            *(dict(benefit_id=n % 10, paid_at=paid_at) for n in range(100))
        )
    assert collect_sorted_rows(benefits.benefit_rows_read(spark, str(tmp_path))) == [
        ("per_benefit", 10, 310, 310, 3010, False),
        ("period", 10, 310, 310, 3010, False),
        ("period_by_month", 10, 110, 310, 3010, False),
        ("pre_aggregated", 10, 310, 310, 3010, False),
    ]


def test_period_report_prunes_monthly_payment_partitions(spark, tmp_path):
    Feed(tmp_path, "benefits").add({"benefit_id": 1})
    payments = (
        dict(benefit_id=1, paid_at=datetime(2026, month, 1)) for month in (5, 6, 7)
    )
    benefits.write_monthly_partitions(
        table(spark, "payments", *payments), f"{tmp_path}/payments.parquet"
    )
    report_df = benefits.benefit_consumption_period(spark, str(tmp_path))
    assert [row.consumed for row in report_df.collect()] == [10]
    assert [scan.folders for scan in get_scan_metrics(report_df) if scan.pruned] == [1]
