"""Priority scheduling of a backlog into fixed-capacity rounds as rows become ready."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence

from tallylake.operators.slices import slice_skewed_groups


def assign_rounds(
    df: DataFrame, priority_col: str, ready_col: str, capacity: int
) -> DataFrame:
    """Add ``turn``, the round in which each row is scheduled.

    Each round takes up to ``capacity`` queued rows, lowest ``priority_col`` value first. A row is
    queued from the round in ``ready_col``, and priorities must be unique. Its delay depends only on
    how many rows with lower values become ready in each round. Rows are therefore sliced by
    priority, and each slice is scheduled independently from its own rows and those counts.
    """
    sliced, last_slice = slice_skewed_groups(df, [], [priority_col], "_slice")
    sliced = sliced.fillna(0, "_slice")
    slice_window = Window.partitionBy(ready_col).orderBy("_slice")
    preceding_counts = (
        sliced.groupBy(ready_col, "_slice")
        .count()
        .select(
            col(ready_col).alias("ready"),
            F.sum("count").over(slice_window).alias("rows"),
            (col("_slice") + 1).alias("first"),
            lead("_slice", 1, last_slice).over(slice_window).alias("last"),
        )
        .filter(lit(last_slice > 0) & (col("first") <= col("last")))
        .select("ready", "rows", explode(sequence("first", "last")).alias("behind"))
    )

    def schedule_slice(slice_rows: pa.Table, counts: pa.Table) -> pa.Table:
        slice_rows = slice_rows.sort_by(priority_col)
        preceding_arrivals = dict(
            zip(counts["ready"].to_pylist(), counts["rows"].to_pylist())
        )
        rounds = _compute_rounds(
            slice_rows[ready_col].to_numpy(), preceding_arrivals, capacity
        )
        return slice_rows.append_column("turn", pa.array(rounds))

    schema = sliced.withColumn("turn", lit(None).cast("bigint")).schema
    scheduled = (
        sliced.groupBy("_slice")
        .cogroup(preceding_counts.groupBy("behind"))
        .applyInArrow(schedule_slice, schema)
    )
    return scheduled.drop("_slice")


def _compute_rounds(
    ready_rounds: np.ndarray, preceding_arrivals: dict[int, int], capacity: int
) -> np.ndarray:
    """Return the scheduled round for each row of a slice sorted by priority.

    ``preceding_arrivals`` counts arrivals per round from earlier slices, which take precedence.
    """
    sorted_indices = np.argsort(ready_rounds, kind="stable")
    arrival_rounds, group_offsets = np.unique(
        ready_rounds[sorted_indices], return_index=True
    )
    arrivals = dict(
        zip(arrival_rounds.tolist(), np.split(sorted_indices, group_offsets[1:]))
    )
    interval_starts = sorted(arrivals.keys() | preceding_arrivals.keys())

    rounds = np.zeros(len(ready_rounds), np.int64)
    queue = np.empty(0, np.int64)
    preceding_backlog = 0
    for start, end in zip(interval_starts, [*interval_starts[1:], None]):
        preceding_backlog += preceding_arrivals.get(start, 0)
        if start in arrivals:
            queue = np.sort(np.concatenate([queue, arrivals[start]]), kind="stable")
        slots = (
            preceding_backlog + len(queue) if end is None else (end - start) * capacity
        )
        reserved_slots = min(preceding_backlog, slots)
        scheduled, queue = np.split(queue, [slots - reserved_slots])
        rounds[scheduled] = (
            start + (reserved_slots + np.arange(len(scheduled))) // capacity
        )
        preceding_backlog -= reserved_slots
    return rounds
