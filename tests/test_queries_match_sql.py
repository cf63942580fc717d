"""Check every query that has reference SQL against its DuckDB result on four datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from rowmend import queries
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.limits import tiny_limits


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


CASES = {
    name: (query, _get_reference_sql(query))
    for name, query in queries.catalogue().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["small", "awkward", "hollow", "empty"])
def outcomes(request, spark):
    """Run the selected queries concurrently and yield their futures with a DuckDB connection to the same tables."""
    dataset_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    selected_names = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = CASES[name][0](spark, str(dataset_dir))
        return result_df.columns, result_df.collect()

    with (
        tiny_limits() if request.param == "awkward" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected_names}
    with connect_duckdb(dataset_dir) as connection:
        yield futures, connection


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(outcomes, name):
    futures, connection = outcomes
    columns, rows = futures[name].result()
    expected = connection.sql(CASES[name][1])
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())
