"""Nightly job that links items to the discount conditions their price qualifies for.

Concurrent runs find the same missing links. The link table uses optimistic concurrency control, so
only one of them commits and a failed run cannot leave a stale lock behind.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from tallylake.defaults import NOW
from tallylake.functions.clock import timestamp_lit
from tallylake.session import create_work_folder
from tallylake.sources.commits import ConcurrentWriteError
from tallylake.sources.stored import StoredTable
from tallylake.sources.tables import read_table

log = logging.getLogger(__name__)

# The minimum price of each discount condition.
MIN_PRICE_BY_CONDITION = {1: 10_000, 2: 30_000, 3: 100_000, 4: 500_000}

LINKS_SCHEMA = "item_id bigint, condition_id int, created_at timestamp_ntz"
_LINK_KEY = ["item_id", "condition_id"]


class ReevaluationResult(NamedTuple):
    inserted: int
    skipped: bool


def link_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, LINKS_SCHEMA, key=_LINK_KEY)


def explode_catalog_links(items: DataFrame) -> DataFrame:
    """Explode each catalog item's ``discounts`` array into one row per link."""
    return items.select("item_id", inline("discounts")).dropna(subset="condition_id")


def find_eligible_links(items: DataFrame, conditions: Mapping[int, int]) -> DataFrame:
    matches = (
        when(col("price") >= min_price, condition_id)
        for condition_id, min_price in conditions.items()
    )
    condition_ids = array_compact(array(*matches).cast("array<int>"))
    return items.select("item_id", explode(condition_ids).alias("condition_id"))


def reevaluate_links(
    links: StoredTable, items: DataFrame, conditions: Mapping[int, int], now: datetime
) -> ReevaluationResult:
    """Insert missing eligible links, unless another run committed after ``links`` was opened."""
    eligible_links = find_eligible_links(items, conditions).withColumn(
        "created_at", timestamp_lit(now)
    )
    try:
        return ReevaluationResult(links.insert_missing(eligible_links), skipped=False)
    except ConcurrentWriteError:
        log.warning("skipped: another run has changed %s meanwhile", links.location)
        return ReevaluationResult(0, skipped=True)


def deduplicate_links(links: StoredTable) -> DataFrame:
    """Keep the earliest link per item and condition, and return duplicate counts per condition."""
    deduplicated = (
        links.read()
        .groupBy(_LINK_KEY)
        .agg(F.min("created_at").alias("created_at"), count("*").alias("copies"))
    )
    links.replace(deduplicated)
    return deduplicated.groupBy("condition_id").agg(
        F.sum("copies").alias("links"),
        count("*").alias("kept"),
        F.sum(col("copies") - 1).alias("duplicates"),
        count_if(col("copies") > 1).alias("items_affected"),
        F.max("copies").alias("most_copies"),
    )


def discount_reevaluation(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[int, int] = MIN_PRICE_BY_CONDITION,
    now: datetime = NOW,
) -> DataFrame:
    """Idempotently link items to their eligible conditions and return all item-condition pairs."""
    items = read_table(spark, data_dir, "catalog_items")
    links = _create_link_table(items)
    existing_links = links.read().withColumn("inserted", lit(False))
    reevaluate_links(links, items, conditions, now)
    return (
        existing_links.unionByName(
            links.last_written().withColumn("inserted", lit(True))
        )
        .groupBy(_LINK_KEY)
        .agg(count("*").alias("links"), bool_or("inserted").alias("inserted"))
    )


def discount_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate links created by concurrent runs and count them per condition."""
    return deduplicate_links(
        _create_link_table(read_table(spark, data_dir, "catalog_items"))
    )


def _create_link_table(items: DataFrame) -> StoredTable:
    links = link_table(
        items.sparkSession, create_work_folder(items.sparkSession, "discount-links")
    )
    links.replace(explode_catalog_links(items))
    return links
