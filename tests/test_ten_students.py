"""Tests on a synthetic student dataset small enough to verify by hand.

The ninth row is an exact duplicate, and the tenth becomes a duplicate once its city is canonicalized.
"""

from dataclasses import replace

import pytest

from rowmend import school
from rowmend.operators import duplicates, knn, profile, statistics, validity
from rowmend.operators.repair import Repair
from rowmend.plans import stages
from rowmend.sources.bundle import Bundle
from tests.support.compare import assert_rows_equal

STUDENTS = [
    (1, 50, 50, 70, "Delhi", "a"),
    (2, 60, 60, 80, "delhi ", "b"),
    (3, 70, 70, 141, "Mumbai", "c"),
    (4, None, 62, 78, "mumbai", "d"),
    (5, 80, 80, None, "Bangalore", "e"),
    (6, 40, -10, 60, "Bengaluru", "f"),
    (7, 90, 90, 95, "bangalore ", "g"),
    (8, 63, 65, 75, "Jaipur", "h"),
    (8, 63, 65, 75, "Jaipur", "h"),
    (5, 80, 80, None, "Bengaluru", "e"),
]
CLEAN_STUDENTS = [
    (1, 50, 50.0, 70.0, "Delhi", "a"),
    (2, 60, 60.0, 80.0, "Delhi", "b"),
    (3, 70, 70.0, 100.0, "Mumbai", "c"),
    (4, 65, 62.0, 78.0, "Mumbai", "d"),
    (5, 80, 80.0, 78.0, "Bengaluru", "e"),
    (6, 40, 0.0, 60.0, "Bengaluru", "f"),
    (7, 90, 90.0, 95.0, "Bengaluru", "g"),
    (8, 63, 65.0, 75.0, "Jaipur", "h"),
]


@pytest.fixture(scope="module")
def students(table):
    return table(STUDENTS, school.RECORD_SCHEMA)


def test_profile_counts_distinct_values(students):
    actual_df = profile.profile(students).select("column_name", "unique_values")
    assert_rows_equal(actual_df, zip(school.RECORD_COLUMNS, (8, 7, 8, 7, 8, 8)))


def test_kurtosis_gate_selects_median_for_single_attendance_outlier(students):
    result = statistics.kurtosis_gate(students, ["attendance_pct"]).first()
    assert (result.mean_value, result.median_value, result.gap, result.strategy) == (
        84.25,
        76.5,
        7.75,
        "median",
    )
    assert result.kurtosis == pytest.approx(4.6546, abs=1e-4)


def test_validity_and_uniqueness(students):
    validity_df = validity.validity_detail(students, school.RANGE_RULES).select(
        "rule", "validity_pct"
    )
    assert_rows_equal(
        validity_df, [("0 <= value <= 100", score) for score in (100.0, 90.0, 87.5)]
    )
    assert_rows_equal(
        duplicates.uniqueness_summary(students, ["student_id"]), [(10, 1, 2, 2, 90.0)]
    )


def test_nearest_neighbours_for_missing_math_mark(table):
    df = table(
        [(4, None, *row[2:]) if row[0] == 4 else row for row in CLEAN_STUDENTS],
        school.RECORD_SCHEMA,
    )
    neighbours_df = knn.list_neighbours(df, school.REPAIR_SETTINGS.neighbours)
    actual_df = neighbours_df.selectExpr(
        "neighbour_rank", "donor_id", "distance * distance / 1.5"
    )
    assert_rows_equal(
        actual_df,
        [(1, 2, 8.0), (2, 8, 18.0), (3, 1, 208.0), (4, 5, 324.0), (5, 3, 548.0)],
    )


def test_repair_stage_writes_clean_data_and_scores(students, vocabulary, tmp_path):
    bundle = stages.run_repair_stage(students, vocabulary, tmp_path)
    assert_rows_equal(bundle.read("clean_data"), CLEAN_STUDENTS)
    scores_before = {
        "Completeness": 95.0,
        "Validity": 92.5,
        "Uniqueness": 90.0,
        "Consistency": 62.5,
    }
    assert_rows_equal(bundle.read("scores_before"), scores_before.items())
    assert_rows_equal(
        bundle.read("scores_after"), [(name, 100.0) for name in scores_before]
    )
    scores_before["OVERALL"] = 85.0
    expected_changes = [
        (name, score, 100.0, 100 - score, f"+{100 - score}")
        for name, score in scores_before.items()
    ]
    assert_rows_equal(bundle.read("score_comparison"), expected_changes)


def test_repair_stage_and_full_pipeline_produce_same_summary(
    spark, students, vocabulary, tmp_path
):
    summary_df = stages.run_repair_stage(students, vocabulary, tmp_path / "alone").read(
        "repair_summary"
    )
    counts_df = summary_df.filter("column_name = 'attendance_pct'").select(
        "rows_dropped", "cells_capped", "cells_filled", "fill_number"
    )
    assert_rows_equal(counts_df, [(2, 1, 1, 78.0)])
    stages.run_stages(spark, students, vocabulary, tmp_path)
    assert_rows_equal(
        Bundle(spark, tmp_path / "repair").notes["repair_summary"], summary_df
    )


def test_repair_supports_custom_column_names(students, vocabulary):
    column_mapping = {
        "city": "home.town",
        "attendance_pct": "days `in` %",
        "marks_math": "value",
    }
    knn_settings = knn.KnnSettings(
        ["value", "marks_science", "days `in` %"], ["value"], "student_id"
    )
    caps = (
        school.REPAIR_SETTINGS.caps[0],
        replace(school.REPAIR_SETTINGS.caps[1], column="days `in` %"),
    )
    settings = replace(
        school.REPAIR_SETTINGS,
        label="home.town",
        caps=caps,
        neighbours=knn_settings,
        whole_columns=["value"],
    )
    settings = replace(
        settings, median_columns=["days `in` %"], mode_columns=["home.town"]
    )
    assert_rows_equal(
        Repair(students.withColumnsRenamed(column_mapping), vocabulary, settings).clean,
        CLEAN_STUDENTS,
    )
