"""Quota allocation for requests in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tallylake.operators.running import with_window_columns, total


def allocate_quota(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    demand_col: str,
    quota: int,
    prior_usage: DataFrame,
) -> DataFrame:
    """Add ``left`` (the key's remaining quota before each row) and ``granted``.

    ``prior_usage`` holds the amount each key ``used`` before these rows. It is unioned in as the
    opening balance of each key's running total, avoiding a join and a second shuffle of hot keys.
    """
    opening_balances = prior_usage.select(
        *keys, col("used").alias(demand_col), lit(True).alias("_opening")
    )
    ledger = df.unionByName(opening_balances, allowMissingColumns=True)
    remaining = greatest(quota - (col("_demanded") - col(demand_col)), lit(0))
    return (
        with_window_columns(ledger, keys, order_by, _demanded=total(demand_col))
        .filter(col("_opening").isNull())
        .select(
            *df.columns,
            remaining.alias("left"),
            least(remaining, demand_col).alias("granted")
        )
    )
