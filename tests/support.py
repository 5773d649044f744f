"""Helpers for building small tables and comparing results."""

import os
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources import schemas
from tallylake.statements import statement_of

DAY = date(2026, 9, 16)
NOON = datetime(2026, 9, 16, 3)

_ORDER_DEFAULTS = dict(
    user_id="u-1", status="PAID", amount=1000, created_at=NOON, updated_at=NOON
)
_TABLE_DEFAULTS = {
    "lake_events": dict(event_id="e", name="page_view", received_at=NOON, dt=DAY),
    "tool_events": dict(name="purchase", event_day=DAY, logged_at=NOON),
    "ingest_requests": dict(
        route="collector", received_at=NOON, origin="https://example.com"
    ),
    "order_snapshot": _ORDER_DEFAULTS,
    "order_changes": dict(_ORDER_DEFAULTS, op="UPDATE", logged_at=NOON),
    "event_outbox": dict(
        event_type="OrderPlaced",
        publisher="order-api",
        aggregate_id=1,
        payload="{}",
        status="PENDING",
        created_at=NOON,
        updated_at=NOON,
    ),
    "delivery_log": dict(queue_name="order-placed", step="attempt", logged_at=NOON),
    "benefits": dict(name="sale", starts_on=DAY, ends_on=DAY, budget=100),
    "payments": dict(amount=1000, discount=10, refunded=0, paid_at=NOON),
    "catalog_items": dict(discounts=[]),
    "request_log": dict(attempt_no=1, arrived_at=NOON),
    "server_work": dict(attempt_no=1, server_id=1, workers=2),
}


def after(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


@cache
def arrow_schema(name: str) -> pa.Schema:
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    ).schema


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from ``rows``, filling omitted columns with defaults or null."""
    return pa.Table.from_pylist(
        [_TABLE_DEFAULTS.get(name, {}) | row for row in rows], arrow_schema(name)
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, list(rows)), schemas.TABLES[name]
    )


class Feed:
    """A Parquet source table in ``folder`` that tests append to one file at a time."""

    def __init__(self, folder: Path, name: str):
        self.name = name
        self.path = str(folder / f"{name}.parquet")
        self._files = 0
        self._opened = time.time() - 3600
        os.makedirs(self.path)

    def add(self, *rows: dict) -> "Feed":
        return self.add_table(make_arrow_table(self.name, list(rows)))

    def add_table(self, arrow_table: pa.Table) -> "Feed":
        self._files += 1
        staging_path = f"{self.path}/.arriving"
        pq.write_table(arrow_table, staging_path)
        os.utime(staging_path, (self._opened + self._files,) * 2)
        os.rename(staging_path, f"{self.path}/part-{self._files:03d}.parquet")
        return self


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    plan = df._jdf.queryExecution().explainString(mode)
    inputs = re.findall(r"\) Exchange\nInput .*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def list_data_files(folder: Path | str) -> list[Path]:
    """List files under ``folder``, excluding the hidden and metadata paths that Spark ignores."""
    return sorted(
        path
        for path in Path(folder).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in schemas.TABLES:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query: Callable, data_dir: str) -> pa.Table:
    return run_sql(statement_of(query), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and row multisets, comparing floats to ten significant digits."""

    def to_multiset(arrow_table: pa.Table) -> Counter:
        return Counter(
            tuple(
                float(f"{v:.10g}") if isinstance(v, float) else v for v in row.values()
            )
            for row in arrow_table.to_pylist()
        )

    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, lacking {list(missing)[:3]}"


@contextmanager
def started_ahead(
    request, test: Callable, job: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``job`` concurrently for each selected case of ``test``, yielding futures by node ID.

    On small inputs Spark's overhead dominates, so this makes the suite several times faster.
    """
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    pool = ThreadPoolExecutor(max(1, os.cpu_count() - 2))
    try:
        yield {case.nodeid: pool.submit(job, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
