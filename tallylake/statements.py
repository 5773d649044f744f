"""Reference SQL that defines the expected query results.

Each query that can be expressed in SQL has a ``.sql`` file of the same name next to its module,
written in DuckDB's dialect against the input tables. The tests run both and compare the results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def statement_of(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
