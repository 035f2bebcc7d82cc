"""Tests comparing named queries with their SQL definitions on typical, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.catalog import discover_queries
from spokehouse.definitions import has_definition
from tests.comparison import assert_same_rows, run_sql_definition

QUERIES = discover_queries()

# These queries also return a timing column, which their SQL definitions omit.
PARTIAL_SQL_DEFINITIONS = {
    "batch_audit": "validation_run_counts",
    "refresh_task_audit": "refresh_task_counts",
}

# The messy dataset uses the Spark session configured to simulate large inputs.
SESSION_FIXTURE_BY_DATASET = {
    "usual_data": "spark",
    "messy_data": "strained",
    "empty_data": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_DATASET)
def outcome(request):
    """Yield the data directory and a future per selected query. The queries are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[request.param])
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    query_names = [case["name"] for case in cases if case["outcome"] == request.param]

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PARTIAL_SQL_DEFINITIONS)
def test_query_matches_sql_definition_except_for_timing_column(outcome, name):
    data_dir, futures = outcome
    actual = futures[name].result()
    expected = run_sql_definition(data_dir, PARTIAL_SQL_DEFINITIONS[name])
    assert_same_rows(actual.select(expected.column_names), expected)
    (timing_column,) = actual.drop_columns(expected.column_names).columns
    assert timing_column.null_count == 0


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not has_definition(PARTIAL_SQL_DEFINITIONS.get(name, name))
    ],
)
def test_query_without_sql_definition_handles_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).isEmpty()
