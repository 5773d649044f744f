"""Compare every query with its reference SQL on sample data, edge-case data and empty tables.

The edge-case data runs with a very small slice size to exercise the code paths for skewed keys.
Queries without reference SQL are only smoke-tested here; their package's tests check the values.
"""

import re
from pathlib import Path

import pytest

from tallylake import catalog
from tallylake.statements import statement_of
from tests.support import assert_same_rows, run_reference_query, started_ahead

QUERIES = catalog.queries()

# Physical plan operators for joins without an equi-join key and for row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def inputs(spark, sliced_spark, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (sliced_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    def run_query(name, data):
        result_df = QUERIES[name](*inputs[data])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with started_ahead(
        request, test_query_returns_what_its_sql_states, run_query
    ) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_what_its_sql_states(request, results, inputs, name, data):
    actual, plan = results[request.node.nodeid].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if statement_of(QUERIES[name]):
        assert_same_rows(actual, run_reference_query(QUERIES[name], inputs[data][1]))


def test_every_query_is_documented_with_its_columns(empty_dir):
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    documented_columns = dict(
        re.findall(r"^\| \[`(\w+)`.*\| (.*) \|$", docs_text, re.MULTILINE)
    )
    assert documented_columns.keys() == QUERIES.keys()
    for query in filter(statement_of, QUERIES.values()):
        assert documented_columns[query.__name__] == ", ".join(
            run_reference_query(query, empty_dir).column_names
        )
