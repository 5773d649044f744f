"""Mix data sources according to target weights that vary over the course of training.

A schedule has rows of ``source, progress, weight``, giving a source's weight at a training progress
between 0 and 1. Weights are interpolated linearly between points and held constant outside them.
The integral of the weight is the source's demand, which determines how many words to sample from
it. Inverting the cumulative demand maps each sampled word to a training position, and sorting by
position yields the curriculum. At any position, sources that are not capped by the epoch limit
contribute in proportion to their weights at that position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    when,
)

from tallylake.functions.columns import finite_or_null, or_zero
from tallylake.llm.corpus import (
    IDENTITY_COLUMNS,
    unique_column_name,
    identity,
    read_documents,
    sanitise_text,
    join_decisions,
)
from tallylake.llm.offsets import with_offsets
from tallylake.llm.scratch import saved
from tallylake.operators.joins import join_on_keys
from tallylake.operators.running import with_window_columns, total

# Start and end weights of a decreasing, a constant and an increasing ramp. They average 1, 2 and 3.
RAMPS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def build_round_robin_schedule(
    docs: DataFrame, ramps: Sequence[tuple[float, float]] = RAMPS
) -> DataFrame:
    """Assign ``ramps`` to the sources round-robin, ordered by code point with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("is_null")).distinct()
    ranked = with_window_columns(sources, [], ["is_null", "source"], rank=total(lit(1)))
    ramp = get(
        lit([list(endpoints) for endpoints in ramps]), (col("rank") - 1) % len(ramps)
    )
    return ranked.select("source", posexplode(ramp).alias("progress", "weight"))


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per row of ``docs``, with the training ``positions`` at which it is sampled.

    Also returns ``doc_id, checksum, source, size, source_size, target``. Sizes are word counts.
    ``budget`` times the total word count is allocated to the sources in proportion to demand. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the rest.
    Documents are sampled whole, in an order determined by ``seed`` that repeats each epoch, so each
    source ends within half a document of its target. The result is deterministic regardless of
    input partitioning.

    A null source is treated like any other, and duplicate rows are counted separately. Documents
    with no words (including null texts) and sources with no weight are never sampled. Schedule
    points with a null, negative or infinite value are ignored, and weights at the same point are
    averaged. Other columns are ignored, and empty input produces an empty plan.
    """
    word_count = regexp_count(sanitise_text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    doc_sizes = docs.select(*identity(), "source", word_count.alias("size"))
    doc_offsets = with_offsets(
        doc_sizes, ["source"], seed, lambda df: saved(df, "sizes")
    )
    source_sizes = doc_offsets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(
        join_on_keys(source_sizes, _compute_demand(schedule), ["source"], "left"),
        "sources",
    )
    targets = _with_targets(sources, budget, max_epochs)

    midpoint = col("offset") + col("size") / 2
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    sampled = F.filter(
        midpoints, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    positions = transform(
        sampled, lambda offset: _position(offset / col("target") * col("demand"))
    )
    return join_on_keys(doc_offsets, targets, ["source"], "left").select(
        *IDENTITY_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions")
    )


def mix_sources(
    docs: DataFrame, schedule: DataFrame, position_col: str | None = None, **options
) -> DataFrame:
    """Build the curriculum: one copy of a row per position from ``plan_mix``, sorted by position.

    Ties are broken by ``doc_id``. Rows are unchanged unless ``position_col`` names an output column
    for the position. ``options`` are passed to ``plan_mix``.
    """
    sort_col = position_col or unique_column_name(docs, "position")
    plan = plan_mix(docs, schedule, **options)
    doc_positions = plan.select(
        *IDENTITY_COLUMNS, "source", explode("positions").alias(sort_col)
    )
    sampled = join_decisions(
        docs, doc_positions, "inner", also_by=["source"], once=True
    )
    ordered = sampled.orderBy(sort_col, "doc_id")
    return ordered if position_col else ordered.drop(sort_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default schedule."""
    docs = read_documents(spark, data_dir)
    sampled_words = (col("size") * size("positions")).alias("taken")
    return (
        plan_mix(docs, build_round_robin_schedule(docs))
        .select("doc_id", "size", "source_size", "target", sampled_words, "positions")
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def _compute_demand(schedule: DataFrame) -> DataFrame:
    """Compute each source's linear ``segments`` and weight integral, in total and before each."""
    progress, weight = (
        finite_or_null(col(name).cast("double")) for name in ("progress", "weight")
    )
    points = (
        schedule.filter(progress.between(0, 1) & (weight >= 0))
        .groupBy("source", progress.alias("start"))
        .agg(avg(weight).alias("weight"))
    )
    source_window = Window.partitionBy("source").orderBy("start")
    start, weight = col("start"), col("weight")
    lead_in = when(row_number().over(source_window) == 1, start).otherwise(0.0)
    end_weight = coalesce(lead(weight).over(source_window), weight)
    length = lead(start, 1, 1.0).over(source_window) - start
    area = col("length") * (weight + col("last")) / 2
    segment = struct("start", "weight", "slope", "before")
    return (
        points.withColumns({"lead_in": lead_in, "length": length, "last": end_weight})
        .select(
            "source",
            stack(
                lit(2),
                lit(0.0),
                "lead_in",
                weight,
                weight,
                start,
                "length",
                weight,
                "last",
            ).alias("start", "length", "weight", "last"),
        )
        .filter(col("length") > 0)
        .withColumn("slope", (col("last") - weight) / col("length"))
        .withColumn("before", F.sum(area).over(source_window) - area)
        .filter(area > 0)
        .groupBy("source")
        .agg(sort_array(collect_list(segment)), F.max(col("before") + area))
        .toDF("source", "segments", "demand")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``: demand times a common scale factor, capped at the source's supply.

    Sources reach their cap in order of supply-to-demand ratio. Assuming the first k are capped, the
    remaining budget gives a candidate scale factor. The correct factor is the maximum over all k.
    """
    supply = when(col("demand") > 0, col("source_size") * max_epochs)
    total_words, total_supply = sources.agg(
        or_zero(F.sum("source_size")), or_zero(F.sum(supply))
    ).first()
    running_totals = with_window_columns(
        sources.filter(col("demand") > 0).withColumn(
            "scarcity", -supply / col("demand")
        ),
        [],
        ["scarcity", "source"],
        supply_left=total(supply),
        demand_left=total("demand"),
    )
    remaining_budget = lit(budget * total_words) - (total_supply - col("supply_left"))
    (scale,) = running_totals.agg(
        or_zero(F.max(remaining_budget / col("demand_left")))
    ).first()
    return sources.withColumn("target", or_zero(least(supply, scale * col("demand"))))


def _position(demand: Column) -> Column:
    """Return the training progress at which the source's weight integral reaches ``demand``."""
    segment = element_at(F.filter("segments", lambda s: s.before < demand), -1)
    remaining = demand - segment.before
    weight_at_position = sqrt(
        greatest(segment.weight**2 + 2 * segment.slope * remaining, lit(0.0))
    )
    return segment.start + 2 * remaining / (segment.weight + weight_at_position)
