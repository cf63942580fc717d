"""Tests for the imputation backtest, checked against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from rowmend.operators.fill_quality import backtest
from rowmend.scaling import lookup, nearest
from tests.support.compare import assert_rows_equal
from tests.support.work import measured_work

SCHEMA = "id long, y double, a double, b double"


def _generate_random_rows(count: int) -> list[tuple]:
    return [
        (i, *marks)
        for i, marks in enumerate(
            np.random.default_rng(0).normal(60, 15, (count, 3)).tolist()
        )
    ]


def _backtest_knn(table, rows: list[tuple]):
    return backtest(table(rows, SCHEMA), "y", ["a", "b"], "id").filter(
        "method LIKE 'knn%'"
    )


def _brute_force_knn_errors(rows: list[tuple]) -> list[tuple]:
    complete_rows = [
        row
        for row in rows
        if not any(value is None or math.isnan(value) for value in row)
    ]
    cases = {row[1:]: row[0] for row in sorted(complete_rows, reverse=True)}
    ids, (y, a, b) = np.array(list(cases.values())), np.array(list(cases)).T
    errors_by_k = {1: [], 5: [], 15: []}
    for case in np.flatnonzero(np.isfinite(a + b)):
        ranked = np.lexsort((ids, (a - a[case]) ** 2 + (b - b[case]) ** 2))
        neighbour_targets = y[ranked[ranked != case]]
        for k, errors in errors_by_k.items():
            errors.append(neighbour_targets[:k].mean() - y[case])
    return [
        (
            f"knn_{k}",
            len(cases),
            float(np.abs(errors).mean()),
            math.sqrt(np.square(errors).mean()),
        )
        for k, errors in errors_by_k.items()
    ]


@pytest.mark.parametrize("is_huge", [False, True])
def test_knn_is_exact_with_block_boundaries_ties_and_duplicate_points(
    table, monkeypatch, is_huge
):
    monkeypatch.setattr(nearest, "MAX_BLOCK", 600)
    if is_huge:
        monkeypatch.setattr(nearest, "MAX_SAMPLE", 400)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    random_rows = _generate_random_rows(1500)
    grid_rows = [
        (2000 + i, i / 7, 50.0 + i % 20, 50.0 + i // 20 % 20) for i in range(800)
    ]
    duplicate_points = [(3000 + i, i / 3, 61.5, 58.5) for i in range(500)] + [
        (4000 + i, i / 3, 0.0, -0.0) for i in range(16)
    ]
    # Synthetic edge cases: duplicate rows, a duplicate id, nulls, NaN and an infinite value.
    edge_cases = [
        *random_rows[:20],
        (7, 1.0, 900.0, 900.0),
        (None, 1.0, 2.0, 3.0),
        (5000, None, 2.0, 3.0),
    ]
    edge_cases += [(5001, 1.0, math.nan, 3.0), (5002, 1.0, math.inf, 3.0)]
    rows = random_rows + grid_rows + duplicate_points + edge_cases
    assert_rows_equal(_backtest_knn(table, rows), _brute_force_knn_errors(rows))


@pytest.mark.parametrize("count", [0, 1])
def test_error_metrics_are_null_with_fewer_than_two_cases(table, count):
    assert_rows_equal(
        _backtest_knn(table, _generate_random_rows(count)),
        [(f"knn_{k}", count, None, None) for k in (1, 5, 15)],
    )


def test_avoids_shuffling_neighbours_for_most_cases(spark, table):
    with measured_work(spark) as metrics:
        _backtest_knn(table, _generate_random_rows(12_000)).collect()
    assert 0 < metrics["rows_shuffled"] < 8 * 12_000


def test_cases_near_block_boundary_share_shuffled_candidates(spark, table):
    with measured_work(spark) as metrics:
        _backtest_knn(table, _generate_random_rows(30_000)).collect()
    assert 0 < metrics["rows_shuffled"] < 6 * 30_000


def test_duplicate_points_within_block_are_searched_once(spark, table):
    rows = [
        (i, i * 7 % 1009 / 10, float(i % 20), float(i // 20 % 20)) for i in range(8_000)
    ]
    with measured_work(spark) as metrics:
        errors = _backtest_knn(table, rows).collect()
    assert_rows_equal(
        table(errors, "method string, cases long, mae double, rmse double"),
        _brute_force_knn_errors(rows),
    )
    assert 0 < metrics["rows_shuffled"] < 4 * 8_000


def test_excludes_neighbours_with_same_id(table):
    # Synthetic edge cases: a duplicate id and a null id.
    rows = [
        (1, 10.0, 0.0, 0.0),
        (1, 20.0, 1.0, 0.0),
        (2, 40.0, 5.0, 0.0),
        (None, 99.0, 0.5, 0.0),
    ]
    expected_knn_1 = ("knn_1", 3, 70 / 3, math.sqrt(1700 / 3))
    expected_larger_k = [(f"knn_{k}", 3, 25.0, math.sqrt(1925 / 3)) for k in (5, 15)]
    assert_rows_equal(_backtest_knn(table, rows), [expected_knn_1, *expected_larger_k])
