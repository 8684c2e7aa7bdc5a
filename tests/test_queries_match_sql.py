"""Compare queries with their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from forecourt.operators.timeline import HOT_ROWS_SETTING
from forecourt.plans.catalog import get_runnable_queries, get_reference_sql
from tests.awkward import write_edge_case_warehouse
from tests.support import assert_results_equal, run_sql, settings, write_tables

QUERIES = get_runnable_queries()
SQL = get_reference_sql()

# Use a time zone far from UTC, disable automatic broadcasts and treat some stations as hot keys.
ADVERSARIAL_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_ROWS_SETTING: "100",
}


@contextmanager
def outcomes(request, session, root):
    """Run the requesting tests' queries concurrently, as a single query leaves most cores idle.

    Yields a function that takes a query name and returns its result and the reference SQL
    result (False if the query has no reference SQL).
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return QUERIES[name](session, root).toArrow(), name in SQL and run_sql(
            root, SQL[name]
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, samples):
    with outcomes(request, spark, str(samples / "sf0.001")) as get_results:
        yield get_results


@pytest.fixture(scope="class")
def on_awkward(request, spark, tmp_path_factory):
    root = write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"), seed=1)
    with settings(spark, ADVERSARIAL_SESSION_CONF), outcomes(
        request, spark, root
    ) as get_results:
        yield get_results


@pytest.fixture(scope="class")
def on_empty(request, spark, tmp_path_factory):
    root = write_tables(tmp_path_factory.mktemp("empty"), gold_products=[])
    with outcomes(request, spark, root) as get_results:
        yield get_results


class TestSampleWarehouse:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_sample, name):
        assert_results_equal(*on_sample(name))


class TestEdgeCaseTables:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_awkward, name):
        actual, expected = on_awkward(name)
        assert expected.num_rows > 0
        assert_results_equal(actual, expected)


class TestEmptyTables:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_empty, name):
        assert_results_equal(*on_empty(name))

    @pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
    def test_query_without_reference_sql_runs(self, on_empty, name):
        actual, _ = on_empty(name)
        assert actual.num_rows == (2 if name == "refresh_failure_recovery" else 0)
