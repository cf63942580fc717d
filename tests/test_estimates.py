"""Tests that approximate queries stay within their error bounds relative to the exact results."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowmend.queries import estimates, shared_sql
from tests.support.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    with connect_duckdb(data_dir) as connection:
        yield str(data_dir), lambda statement: connection.sql(statement).fetchall()


def _fetch_non_null_values(sql, column: str) -> np.ndarray:
    return np.array(
        sql(
            f"SELECT {column}::DOUBLE FROM {shared_sql.RESULTS} WHERE {column} IS NOT NULL"
        )
    ).ravel()


def test_approx_distinct_counts_within_error_bound(spark, tables):
    data_dir, sql = tables
    rows = estimates.approx_profile(spark, data_dir).collect()
    assert len(rows) == 6 + 19 + 11 + 6
    for table_name, column, row_count, null_count, estimate in rows:
        source = shared_sql.TABLES.get(table_name, table_name)
        ((total, non_null_count, exact),) = sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {source}"
        )
        assert (row_count, null_count) == (total, total - non_null_count)
        assert (
            abs(estimate - exact) <= max(0.05 * exact, 2)
            and estimate <= non_null_count
            and (estimate > 0) == (exact > 0)
        )


def test_approx_quartiles_within_error_bound(spark, tables):
    data_dir, sql = tables
    rows = estimates.approx_quartiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        product(shared_sql.NUMERIC_COLUMNS["term_results"], (1, 2, 3)),
    )
    for column, quartile, count, estimate in rows:
        values = _fetch_non_null_values(sql, column)
        assert count == len(values) and (estimate is None) == (count == 0)
        if count:
            assert (values < estimate).sum() <= (quartile / 4 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * count - 1


def test_approx_median_imputation_within_error_bound(spark, tables):
    data_dir, sql = tables
    rows = estimates.impute_approx_median(spark, data_dir).collect()
    cells_sql = shared_sql.cells(
        shared_sql.RESULTS, [*shared_sql.SCORE_COLUMNS, "study_hours"]
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        sql(f"SELECT result_id, column_name FROM {cells_sql} WHERE v IS NULL"),
    )
    for column, fill_value in {row[1:] for row in rows}:
        values = _fetch_non_null_values(sql, column)
        assert (
            max((values < fill_value).sum(), (values > fill_value).sum())
            <= 0.501 * len(values) + 1
        )


def test_approx_frequent_values_within_error_bound(spark, tables):
    data_dir, sql = tables
    rows = estimates.approx_frequent_values(spark, data_dir).collect()
    for column in ("city", "teacher_notes"):
        counts = Counter(
            value
            for (value,) in sql(
                f"SELECT {column} FROM students WHERE {column} IS NOT NULL"
            )
        )
        rows_by_value, total = {
            row.text_value: row for row in rows if row.column_name == column
        }, counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert (
                counts[value] >= 0.008 * total
                and abs(row.count_estimate - counts[value]) <= 0.002 * total
            )
            assert row.present_count == total


def test_approx_period_uniqueness_within_error_bound(spark, tables):
    data_dir, sql = tables
    exact_rows = sql(f"""
        SELECT period, count(*), count(DISTINCT student_id), count(DISTINCT ({shared_sql.RECORD_COLUMNS_SQL}))
        FROM (SELECT *, unnest([batch_day::VARCHAR, strftime(batch_day, '%Y-%m'), 'all']) AS period
              FROM {shared_sql.DAILY_FEED})
        GROUP BY 1 ORDER BY 1""")
    for actual, expected in zip(
        sorted(estimates.approx_period_uniqueness(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(0.03 * b, 3) and a <= actual.row_count
            for a, b in zip(actual[2:], expected[2:])
        )


def test_sampled_quality_scores_are_deterministic_and_within_error_bound(spark, tables):
    data_dir, sql = tables
    rows = estimates.sampled_quality_estimate(spark, data_dir).collect()
    assert rows == estimates.sampled_quality_estimate(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(shared_sql.MEASURE_COLUMNS)
    for column, sample_size, complete_pct, valid_pct in rows:
        counts_sql = (
            f"count(*), count({column}), count(*) FILTER ({column} BETWEEN 0 AND 100)"
        )
        ((total, non_null_count, valid_count),) = sql(
            f"SELECT {counts_sql} FROM {shared_sql.STUDENTS}"
        )
        assert abs(sample_size - total / 10) <= 6 * math.sqrt(total * 0.09)
        if not total:
            assert (complete_pct, valid_pct) == (None, 100)
            continue
        sampled_non_null = sample_size * complete_pct / 100
        for estimate, rate, n in (
            (complete_pct, non_null_count / total, sample_size),
            (valid_pct, valid_count / non_null_count, sampled_non_null),
        ):
            assert abs(estimate / 100 - rate) <= 6 / n + 6 * math.sqrt(
                rate * (1 - rate) / n
            )


def test_files_with_same_name_are_sampled_independently(spark, small, tmp_path):
    arrow_table = pq.read_table(small / "students.parquet").slice(0, 15)
    for partition_dir in (
        tmp_path / root / "students.parquet" / f"school={n}"
        for root in "ab"
        for n in range(400)
    ):
        partition_dir.mkdir(parents=True)
        pq.write_table(arrow_table, partition_dir / "part-0.parquet")
    original, relocated = (
        estimates.sampled_quality_estimate(spark, str(tmp_path / root)).collect()
        for root in "ab"
    )
    assert original == relocated and abs(
        original[0].sample_rows - 600
    ) <= 6 * math.sqrt(6_000 * 0.09)
