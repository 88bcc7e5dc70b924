"""Tests that every query with reference SQL returns the same columns and rows as DuckDB.

The edge-case tables run with broadcast joins disabled to also cover the joins used at scale.
Every plan that a query executes, including intermediate ones, is checked for unscalable operators.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from halfstar.cli import get_query_registry
from tests.compare import assert_matches_sql

QUERIES = get_query_registry()
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
MAX_CONCURRENT_QUERIES = 6


def get_reference_sql(name: str) -> str | None:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, scalable_plans):
    """Run the selected comparisons concurrently, since each one uses only a single core."""
    paths = {folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES}
    sessions = {folder: spark.newSession() for folder in DATA_DIR_FIXTURES}
    sessions["odd_dir"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (name, folder): pool.submit(compare, sessions[folder], name, paths[folder])
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
