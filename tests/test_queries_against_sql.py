"""Tests that compare each deterministic named query with its reference SQL, executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from caselake.catalog import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()


def _get_sql_statement(name: str) -> str | None:
    sql_module = import_module(
        QUERIES[name].__module__.replace(".queries", ".expected_sql")
    )
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each query uses only one core on data this small."""

    def run_comparison(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), _get_sql_statement(name), data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["data"]): pool.submit(
            run_comparison, params["name"], request.getfixturevalue(params["data"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
@pytest.mark.parametrize("name", list(filter(_get_sql_statement, QUERIES)))
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
