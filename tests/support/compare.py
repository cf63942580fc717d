"""Helpers for comparing Spark results with expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error doesn't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 6) + 0) if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    sides = [
        side.collect() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in sides
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert mismatches[:3] == []


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
