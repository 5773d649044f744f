"""App versions as arrays of three integers, which Spark compares element by element."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, get, split, when

from tallylake.functions.columns import ColumnOrName, as_column, or_zero

_PARSEABLE_VERSION_PATTERN = r"(?s)\A\d{0,9}(\.\d{0,9}(\.\d{0,9}(\..*)?)?)?\z"
_COMPLETE_VERSION_PATTERN = r"\A\d{1,9}\.\d{1,9}\.\d{1,9}\z"


def parse_version(text: ColumnOrName) -> Column:
    """Parse ``text`` into ``[major, minor, patch]``, or null if any of these is not numeric.

    Missing and empty parts default to 0, and parts after the third are ignored.
    """
    parts = split(text, r"\.")
    numbers = (or_zero(get(parts, index).try_cast("int")) for index in range(3))
    return when(as_column(text).rlike(_PARSEABLE_VERSION_PATTERN), array(*numbers))


def is_complete_version(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly three dot-separated numbers."""
    return as_column(text).rlike(_COMPLETE_VERSION_PATTERN)


def format_version(version: ColumnOrName) -> Column:
    return array_join(as_column(version).cast("array<string>"), ".")
