"""Logistic regression in a single pass over the data.

Features are binned onto a grid, and Spark counts the rows per grid cell and label. MLlib trains on
those counts, so its iterations never rescan the input. The counts are integers, so the model does
not depend on how the input is partitioned. Scoring is a column expression. Log-scaling the features
keeps the grid small without clipping any values.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    log1p,
    pmod,
    rint,
    signum,
    when,
    xxhash64,
)

from tallylake.functions.columns import ColumnOrName, as_column, or_zero
from tallylake.operators.joins import join_on_keys
from tallylake.session import truncate_lineage, run_concurrently

NUM_FOLDS = 5

# L2 penalty relative to the summed loss, so its effect shrinks as the row count grows.
_PENALTY = 2.0
# Smoothing pseudo-count that shrinks each category's rate towards the global rate.
_PRIOR_ROWS = 20
_CELLS_PER_TASK = 1_000_000


class Feature(NamedTuple):
    """A non-null numeric feature with bin width ``step``."""

    value: Column
    step: float


def signed_log(value: ColumnOrName) -> Column:
    value = as_column(value).cast("double")
    return signum(value) * log1p(F.abs(value))


def target_encode(
    df: DataFrame, columns: Sequence[str], label: str, key: str
) -> DataFrame:
    """Replace each of ``columns`` with its category's shift in the log-odds of ``label``.

    Every category, including null, gets its own smoothed rate. Rows with a null label are encoded
    but do not contribute to the rates. Labelled rows use out-of-fold rates, with folds assigned by
    ``key``, to prevent target leakage through rare categories.
    """
    labelled = df.filter(col(label).isNotNull())
    fold = _assign_fold(key)
    positive_count, total_count = labelled.agg(count_if(label), count("*")).first()
    base_rate = (positive_count + 1) / (total_count + 2)
    held_out_fold = when(col(label).isNotNull(), fold).otherwise(NUM_FOLDS)

    def compute_out_of_fold_lift(fold_id: int) -> Column:
        positives = count_if((fold != fold_id) & col(label)) / base_rate + _PRIOR_ROWS
        negatives = (
            count_if((fold != fold_id) & ~col(label)) / (1 - base_rate) + _PRIOR_ROWS
        )
        return log(positives / negatives)

    lifts = array(*map(compute_out_of_fold_lift, range(NUM_FOLDS + 1))).alias("_lifts")
    for name in columns:
        joined = join_on_keys(df, labelled.groupBy(name).agg(lifts), [name], "left")
        df = joined.withColumn(name, or_zero(get("_lifts", held_out_fold))).drop(
            "_lifts"
        )
    return df


def fit(df: DataFrame, features: Sequence[Feature], label: str) -> Column:
    """Fit a model on ``df`` and return an expression for the predicted probability of ``label``."""
    return _fit_model(features, _count_cells(df, features, label, fold=lit(0)))


def cross_fit(
    df: DataFrame, features: Sequence[Feature], label: str, key: str
) -> Column:
    """Return the out-of-fold predicted probability of ``label``, with folds assigned by ``key``."""
    fold = _assign_fold(key)
    cells = _count_cells(df, features, label, fold)

    def fit_fold(fold_id: int) -> Column:
        return when(
            fold == fold_id, _fit_model(features, cells.filter(col("fold") != fold_id))
        )

    return coalesce(*run_concurrently(df.sparkSession, fit_fold, range(NUM_FOLDS)))


def _assign_fold(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_FOLDS)).cast("int")


def _count_cells(
    df: DataFrame, features: Sequence[Feature], label: str, fold: Column
) -> DataFrame:
    """Count rows per non-empty cell, in deterministic order and as few partitions as needed."""
    binned = array(*(rint(value / step) * step for value, step in features))
    keys = {"fold": fold, "label": col(label).cast("double"), "features": binned}
    cells = truncate_lineage(
        df.groupBy(*(value.alias(name) for name, value in keys.items())).count()
    )
    num_partitions = max(1, math.ceil(cells.count() / _CELLS_PER_TASK))
    sorted_cells = cells.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return truncate_lineage(
        sorted_cells.withColumn("features", array_to_vector(col("features")))
    )


def _fit_model(features: Sequence[Feature], cells: DataFrame) -> Column:
    (row_count,) = cells.agg(F.sum("count")).first()
    if not row_count:
        return lit(0.5)
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PENALTY / row_count,
        standardization=False,
    ).fit(cells)
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature.value * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
