"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, concat_ws, lit, octet_length

from tallylake.functions.columns import or_zero

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner and left outer, semi or anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits; otherwise leave it for a shuffle join."""
    (size_bytes,) = df.agg(_size_in_bytes(df.columns)).first()
    return broadcast(df) if size_bytes <= max_bytes else df


class KeyFilter:
    """Filters a large table to the keys present in ``keys_df``.

    The size and min/max range of the keys are computed up front. The range enables partition
    pruning and row group skipping. A small key set is broadcast to avoid shuffling the large
    table; a large one uses a shuffle join.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._keys = keys
        self._wanted = keys_df.select(*keys)
        size_bytes, *key_ranges = self._wanted.agg(
            _size_in_bytes(keys),
            *(array(F.min(k), F.max(k)).cast("array<string>") for k in keys),
        ).first()
        self._is_short = size_bytes <= max_broadcast_bytes
        self._in_range = lit(True)
        for (key, dtype), bounds in zip(self._wanted.dtypes, key_ranges, strict=True):
            low, high = (lit(bound).cast(dtype) for bound in bounds)
            self._in_range &= col(key).isNull() | col(key).between(low, high)

    def matches(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` whose key is in the key set."""
        keys_df = broadcast(self._wanted) if self._is_short else self._wanted.distinct()
        return join_on_keys(df.filter(self._in_range), keys_df, self._keys, "left_semi")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` for a downstream join without shuffling. May keep non-matching rows."""
        return self.matches(df) if self._is_short else df.filter(self._in_range)


def _size_in_bytes(columns: Sequence[str]) -> Column:
    return or_zero(F.sum(octet_length(concat_ws("", *columns)) + _ROW_OVERHEAD_BYTES))
