import math
from collections import Counter
from fractions import Fraction

import pytest

from rowmend.operators.inject import inject_nulls
from rowmend.plans import generate
from rowmend.queries import defects, inputs, shared_sql, stages
from tests.support.compare import assert_rows_equal, connect_duckdb


def _assert_uniform(values, choices) -> None:
    counts = Counter(values)
    probability = 1 / len(choices)
    assert set(counts) == set(choices)
    tolerance = 6 * math.sqrt(counts.total() * probability * (1 - probability))
    assert all(
        abs(count - counts.total() * probability) <= tolerance
        for count in counts.values()
    )


def test_generated_students_have_injected_defects_and_uniform_values(spark, medium):
    rows = stages.generate_dirty_students(spark, str(medium)).collect()
    with connect_duckdb(medium) as connection:
        num_students = connection.sql("SELECT count(*) FROM students").fetchall()[0][0]
        top_values_sql = "SELECT {0} FROM students WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {1}"
        cities = [
            city
            for (city,) in connection.sql(top_values_sql.format("city", 8)).fetchall()
        ]
        notes = [
            note
            for (note,) in connection.sql(
                top_values_sql.format("teacher_notes", 15)
            ).fetchall()
        ]
    assert Counter(row.student_id for row in rows) == {
        i: 2 if i % 40 in (8, 24) else 1 for i in range(1, num_students + 1)
    }
    students = set(rows)
    assert len(students) == num_students
    assert all((s.marks_science == -10) == (s.student_id % 40 == 6) for s in students)
    assert all((s.attendance_pct == 141) == (s.student_id % 40 == 3) for s in students)
    assert sum(s.marks_math is None for s in students) == 3 * num_students // 40
    assert (
        0.95 * 3 * num_students / 40
        < sum(s.attendance_pct is None for s in students)
        <= 3 * num_students // 40
    )
    assert not any(s.marks_math is None and s.attendance_pct is None for s in students)
    _assert_uniform(
        [s.marks_math for s in students if s.marks_math is not None], range(30, 100)
    )
    _assert_uniform(
        [s.marks_science for s in students if s.marks_science >= 0], range(30, 100)
    )
    _assert_uniform(
        [s.attendance_pct for s in students if s.attendance_pct not in (None, 141)],
        range(55, 100),
    )
    _assert_uniform(
        [(s.city, s.teacher_notes) for s in students],
        [(city, note) for city in cities for note in notes],
    )


def test_seed_determines_rows_regardless_of_partitioning(spark):
    def generate_rows(seed: int, num_partitions: int) -> Counter:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", num_partitions)
        try:
            return Counter(
                generate.generate_dirty_records(
                    spark, 200, seed, generate.CITIES, generate.NOTES
                ).collect()
            )
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")

    assert generate_rows(42, 1) == generate_rows(42, 7) != generate_rows(43, 7)


def test_generation_handles_empty_and_null_input(spark, hollow, empty):
    assert stages.generate_dirty_students(spark, str(empty)).count() == 0
    assert_rows_equal(
        stages.generate_dirty_students(spark, str(hollow)).select(
            "city", "teacher_notes"
        ),
        [(None, None)] * 3,
    )


def test_inject_nulls_changes_exactly_the_requested_cells(spark, awkward, tiny_limits):
    columns = ["submission_id", *shared_sql.MEASURE_COLUMNS]
    rows = sorted(defects.inject_nulls(spark, str(awkward)).collect())
    with connect_duckdb(awkward) as connection:
        source_rows = connection.sql(
            f"SELECT {', '.join(columns)} FROM {shared_sql.FEED} ORDER BY 1"
        ).fetchall()
    expected_nulls = 3 * len(source_rows) // 40
    assert Counter(row.blanked for row in rows if row.blanked) == {
        "marks_math": expected_nulls,
        "attendance_pct": expected_nulls,
    }
    for row, source_row in zip(rows, source_rows, strict=True):
        assert list(row[:4]) == [
            None if column == row.blanked else value
            for column, value in zip(columns, source_row)
        ]
    repartitioned_df = (
        inputs.feed(spark, str(awkward)).select(columns).repartition(5, "marks_math")
    )
    assert_rows_equal(
        inject_nulls(repartitioned_df, "submission_id", generate.MISSING_RATES, 42),
        rows,
    )


def test_inject_nulls_rejects_total_rate_above_one(table):
    with pytest.raises(ValueError, match="more than the whole"):
        inject_nulls(
            table([], "id long, a int, b int"),
            "id",
            {"a": Fraction(2, 3), "b": Fraction(1, 2)},
            0,
        )
