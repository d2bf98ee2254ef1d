"""Run each built-in query on sample, edge-case and empty data, checking its plan and any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rankshelf.queries import discover_queries, get_reference_sql
from tests.support import assert_tables_equal, get_physical_plan, query_duckdb_table

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a (plan, rows) future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name, data_dir):
        session = spark.newSession() if name.startswith(("sql_", "ask_")) else spark
        result_df = QUERIES[name](session, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, outcomes, name, data):
    plan, rows = outcomes[name, data].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if sql := get_reference_sql(QUERIES[name]):
        assert_tables_equal(
            rows, query_duckdb_table(request.getfixturevalue(data), sql)
        )
    else:
        assert (len(rows) == 0) == (data == "empty")
    if data == "awkward":
        assert len(rows) > 0
