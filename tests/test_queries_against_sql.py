"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from spudcast.queries.catalog import QUERIES
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    changed_settings,
    get_data_folder,
    connect_duckdb,
)


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module", params=["sample_tables", "odd_rows_as_if_large"])
def outcomes(request, spark, odd_folder):
    """Run the selected queries concurrently; return the data folder and futures by query name."""
    is_sample = request.param == "sample_tables"
    folder, settings = (
        (get_data_folder("sf0.001"), {})
        if is_sample
        else (odd_folder, NO_COALESCE_SETTINGS)
    )
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with changed_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return folder, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, name):
    folder, futures = outcomes
    result = futures[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, connect_duckdb(folder).sql(REFERENCE_SQL[name]))
