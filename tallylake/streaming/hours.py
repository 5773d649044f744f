"""Helpers for append-only streaming state that is partitioned by hour and expired by partition."""

from datetime import datetime, timedelta

from pyspark.sql import Column

from tallylake.functions.clock import timestamp_lit, whole_intervals_between
from tallylake.functions.columns import ColumnOrName
from tallylake.sources.stored import StoredTable

_HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, for use as a table's ``hour`` partition value."""
    return whole_intervals_between(timestamp_lit(_EPOCH), timestamp, _HOUR)


def drop_expired_partitions(state_table: StoredTable, cutoff: datetime) -> None:
    """Drop hourly partitions ending at or before ``cutoff``, without reading or rewriting data."""
    cutoff_hour = (cutoff - _EPOCH) // _HOUR
    state_table.drop_partitions(lambda hour: int(hour) < cutoff_hour)
