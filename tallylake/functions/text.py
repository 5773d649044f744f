"""String length, encoding and parsing helpers that match browser and web service behaviour."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    url_encode,
    when,
)

from tallylake.functions.columns import ColumnOrName, as_column

# Replacements that convert Spark's form encoding to URI component encoding.
_FORM_TO_COMPONENT = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def exceeds_utf16_length(text: ColumnOrName, max_length: int) -> Column:
    """Check whether ``text`` exceeds ``max_length`` UTF-16 code units (an emoji counts as two)."""
    utf16_length = length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))
    # The UTF-8 byte count is an upper bound on the UTF-16 length, so most rows skip the regex.
    return (octet_length(text) > max_length) & (utf16_length > max_length)


def replace_all(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal ``replacements`` in order, which is much cheaper than ``translate``."""
    text = as_column(text)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def uri_component(text: ColumnOrName) -> Column:
    """Percent-encode everything but ASCII letters, digits and ``-_.!~*'()``."""
    return replace_all(url_encode(text), _FORM_TO_COMPONENT)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus as ``data_type``; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
