"""Run streaming queries with either an available-now or a processing-time trigger."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylake.session import cached
from tallylake.sources.commits import BatchId
from tallylake.sources.streams import TriggerConfig

log = logging.getLogger(__name__)

# Name of the observed metrics that ``StreamRun`` reports as batch counts.
COUNTS = "counts"

type Counts = Mapping[str, int]
type Step = Callable[[DataFrame, BatchId], Counts]


@dataclass
class StreamRun:
    """A started streaming query and the counts reported by its micro-batches."""

    query: StreamingQuery
    _counts: dict[int, Counts] = field(default_factory=dict)

    def batches(self) -> list[Counts]:
        for progress in self.query.recentProgress:
            if COUNTS in progress.observedMetrics:
                self._counts.setdefault(
                    progress.batchId, progress.observedMetrics[COUNTS].asDict()
                )
        return [counts for _, counts in sorted(self._counts.copy().items())]

    def total(self, name: str) -> int:
        return sum(counts.get(name, 0) for counts in self.batches())

    def __repr__(self) -> str:
        batches = self.batches()
        totals = {name: self.total(name) for name in sorted(set().union(*batches))}
        return f"Run(batches={len(batches)}, totals={totals})"


def run_stream(
    writer: DataStreamWriter, state_dir: str, trigger: TriggerConfig
) -> StreamRun:
    """Start a stream checkpointed in ``state_dir``. Await termination unless an interval is set."""
    return _start_stream(writer, state_dir, trigger, {})


def run_batches(
    stream_df: DataFrame,
    process_batch: Step,
    state_dir: str,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamRun:
    """Run a stream like ``run_stream``, calling ``process_batch`` on each micro-batch.

    Spark replays the same batch after a failure. To be idempotent, ``process_batch`` must pass its
    ``BatchId`` to every stored table write. The table that its other writes depend on must be
    written last.
    """
    counts: dict[int, Counts] = {}

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint: it survives restarts but not a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        counts[batch_number] = process_batch(batch_df, BatchId(query_id, batch_number))
        log.info("batch %d of %s: %s", batch_number, state_dir, counts[batch_number])

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return _start_stream(writer, state_dir, trigger, counts)


def run_updates(
    aggregated_df: DataFrame,
    process_batch: Step,
    state_dir: str,
    trigger: TriggerConfig,
) -> StreamRun:
    """Call ``run_batches`` in update mode, passing changed aggregate rows to ``process_batch``."""

    def materialize_and_process(updates_df: DataFrame, batch_id: BatchId) -> Counts:
        with cached(updates_df):
            # Spark commits state only when the batch is evaluated, which a replay might skip.
            updates_df.count()
            return process_batch(updates_df, batch_id)

    return run_batches(
        aggregated_df, materialize_and_process, state_dir, trigger, output_mode="update"
    )


def _start_stream(
    writer: DataStreamWriter,
    state_dir: str,
    trigger: TriggerConfig,
    counts: dict[int, Counts],
) -> StreamRun:
    writer = writer.option("checkpointLocation", f"{state_dir}/position")
    if trigger.every:
        return StreamRun(writer.trigger(processingTime=trigger.every).start(), counts)
    run = StreamRun(writer.trigger(availableNow=True).start(), counts)
    # Spark retains only the most recent progress reports, so poll them while the query runs.
    while not run.query.awaitTermination(5):
        run.batches()
    return run
