"""Test every built-in query against its reference SQL.

On tables this small a query uses only about one core, so the selected cases are submitted to a
thread pool up front and each test waits for its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from keyweave.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql, assert_rows_equal

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, hot_key_settings):
    """Map each selected ``(tables, name)`` to a future. Queries on ``odd_tables`` treat every key as a hot key."""

    def run_query(name: str, data_dir: str, settings: dict):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            run_query,
            name,
            request.getfixturevalue(tables),
            hot_key_settings if tables == "odd_tables" else {},
        )
        for tables, name in ((case["tables"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_matches_reference_sql(request, results, tables, name):
    assert_matches_sql(
        results[tables, name].result(),
        request.getfixturevalue(tables),
        get_reference_sql(QUERIES[name]),
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_handles_empty_tables(results, tables, name):
    assert_rows_equal(
        results[tables, name].result(),
        [(0, 0, 0.0)] if name == "approx_triangle_count" else [],
    )
