"""Check the built-in reports on a small synthetic dataset against results computed by hand or with NumPy."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from rowmend.plans import register
from rowmend.queries import catalogue, inputs
from tests.support import made_up
from tests.support.compare import assert_rows_equal

NAN, LONG_NOTE = math.nan, "A long note. " * 30
STUDENTS = [
    (1, 50.5, 50, 70, "Arvale", "a"),
    (1, 50.5, 50, 70, "Arvale", "a"),
    (1, 50.5, 50, 70, " arv", "a"),
    (2, 60, -10, 141, "older arvale", LONG_NOTE),
    (2, 60, 0, 100, "older arvale", LONG_NOTE),
    (3, NAN, 62, None, None, " "),
    (3, None, 62, NAN, None, " "),
    (4, 110, 80, 60, "arvalle", "d"),
    (4, 20, 80, None, "ARVALLE", None),
]
ALIASES = {
    "arvale": "Arvale",
    "arv": "Arvale",
    "older arvale": "Old Arvale",
    "old arvale": "Arvale",
}
DAY = made_up.START_TIME
NEXT_DAY = made_up.START_TIME + timedelta(days=1)
FEED = [
    (10, 1, None, DAY, 1, 50, NAN, 70, "arv", "x"),
    (11, 1, None, DAY, 1, 50, None, 70, "arv", "x"),
    (12, 1, None, DAY, 1, 55, -5, 71, "ARV", "x"),
    (13, 1, None, NEXT_DAY, None, None, 30, 72, None, None),
    (14, 1, None, NEXT_DAY, None, None, 30, 700, "new town", None),
]
# Columns: result_id, school_id, track, score_math, score_science, score_reading, study_hours.
RESULTS = [
    (7, 1, "arts", 10, 10, 10, 1),
    (3, 1, "arts", 10, 10, 10, 1),
    (4, 1, None, 20, 20, 20, NAN),
    (5, 2, "trade", 60, 60, 60, 2),
    (6, 2, "science", None, 60, 60, 3),
    (8, 2, None, 90, 90, 90, 100),
    (9, None, None, None, None, None, None),
]

# Six rows remain after deduplication. The median attendance is 85 and the city mode is Arvalle after a tie-break.
# The only missing math mark is imputed with the mean of all five donors, 60.1.
CLEAN_STUDENTS = [
    (1, 50, 50.0, 70.0, "Arvale", "a"),
    *[(2, 60, 0.0, 100.0, "Old Arvale", LONG_NOTE)] * 2,
    (3, 60, 62.0, 85.0, "Arvalle", " "),
    (4, 110, 80.0, 60.0, "Arvalle", "d"),
    (4, 20, 80.0, 85.0, "Arvalle", None),
]


def _expected_distribution_row(method, imputed_values):
    values = np.array([10, 10, 20, 60, 90, *imputed_values], float)
    return (
        method,
        len(values),
        *map(
            float,
            (values.mean(), values.std(ddof=1), *np.quantile(values, [0.25, 0.75])),
        ),
    )


def _expected_error_row(method, predictions):
    errors = np.array(predictions) - [10, 20, 60, 90]
    return method, 4, float(np.abs(errors).mean()), math.sqrt((errors**2).mean())


def _expected_drift_row(day, column_index, column_name):
    baseline = pd.Series([row[column_index] for row in STUDENTS], dtype=float)
    batch = pd.Series(
        [row[4 + column_index] for row in FEED if row[3] == day], dtype=float
    )
    cdf_diffs = [
        abs((batch.dropna() <= x).mean() - (baseline.dropna() <= x).mean())
        for x in [*baseline.dropna(), *batch.dropna()]
    ]
    metrics = (
        batch.isna().mean(),
        baseline.isna().mean(),
        batch.dropna().median(),
        baseline.median(),
        max(cdf_diffs),
    )
    return (
        day.date(),
        column_name,
        *[None if math.isnan(metric) else float(metric) for metric in metrics],
    )


EXPECTED = {
    "clean_students": CLEAN_STUDENTS,
    "duplicate_flags": [
        (10, 10, False, False),
        (11, 10, True, True),
        (12, 12, False, True),
        (13, 13, False, False),
        (14, 14, False, True),
    ],
    "conflicting_student_ids": [
        (1, 3, 2, "city"),
        (2, 2, 2, "marks_science,attendance_pct"),
        (4, 2, 2, "marks_math,attendance_pct,city,teacher_notes"),
    ],
    "hidden_duplicates": [(1, 50.5, 50.0, 70.0, "Arvale", "a", 3, 2)],
    "dedup_audit": [(9, 6, 3, 2, 1)],
    "keep_first_of_duplicates": [
        (n, None, 2 if n == 3 else 1, i) for i, n in enumerate([3, 4, 5, 6, 8, 9])
    ],
    "cap_audit": [
        ("marks_science", 1, 0.0, 80.0, 0),
        ("attendance_pct", 1, 60.0, 100.0, 0),
    ],
    "consistency_map": [
        (" arv", "Arv", 0),
        ("Arvale", "Arvale", 1),
        ("ARVALLE", "Arvalle", 2),
        ("arvalle", "Arvalle", 3),
        ("older arvale", "Older Arvale", 4),
    ],
    "unmapped_cities": [("arvalle", 2, 2, "arvale", 1, "Arvale")],
    "impute_by_school": [
        *[(n, 1.0, "given", "arts", "given") for n in (3, 7)],
        (4, 1.0, "school", "arts", "school"),
        (5, 2.0, "given", "trade", "given"),
        (6, 3.0, "given", "science", "given"),
        (8, 100.0, "given", "science", "school"),
        (9, 2.0, "table", "arts", "table"),
    ],
    "imputation_audit": [
        ("marks_math", "knn", 1, None, None, 5),
        ("marks_science", "knn", 0, None, None, 5),
        ("attendance_pct", "median", 2, 85.0, None, None),
        ("city", "mode", 1, None, "Arvalle", None),
    ],
    "repair_run_summary": [
        ("student_id", 9, 6, 3, 0, None, None, None, None, None, None, 0, 0),
        ("marks_math", 9, 6, 3, 0, None, None, "knn", None, None, 5, 1, 0),
        ("marks_science", 9, 6, 3, 1, 0.0, 80.0, "knn", None, None, 5, 0, 0),
        ("attendance_pct", 9, 6, 3, 1, 60.0, 100.0, "median", 85.0, None, None, 2, 0),
        ("city", 9, 6, 3, 0, None, None, "mode", None, "Arvalle", None, 1, 0),
        ("teacher_notes", 9, 6, 3, 0, None, None, None, None, None, None, 0, 1),
    ],
    "repair_change_log": [
        (1, "marks_math", "rounded", 50.5, 50.0, None),
        (2, "marks_science", "capped", -10.0, 0.0, None),
        (2, "attendance_pct", "capped", 141.0, 100.0, None),
        (3, "marks_math", "knn", None, 60.0, None),
        (3, "city", "mode", None, None, "Arvalle"),
        *[(n, "attendance_pct", "median", None, 85.0, None) for n in (3, 4)],
    ],
    "release_validated_notes": [
        (*CLEAN_STUDENTS[row_index], status)
        for row_index, status in {
            0: "released",
            1: "released",
            3: "no_notes",
            4: "out_of_range",
            5: "no_notes",
        }.items()
    ],
    "repair_until_stable": [
        (*row, 3)
        for row in (
            CLEAN_STUDENTS[0],
            (2, 60, 0.0, 100.0, "Arvale", LONG_NOTE),
            *CLEAN_STUDENTS[3:],
        )
    ],
    "scores_by_repair_step": [
        (0, 9, 85.2, 86.0, 77.8, 80.0, 82.2),
        (1, 9, 85.2, 86.0, 66.7, 100.0, 84.5),
        (2, 6, 86.1, 79.4, 100.0, 100.0, 91.4),
        (3, 6, 86.1, 93.3, 83.3, 100.0, 90.7),
        (4, 6, 94.4, 93.3, 83.3, 100.0, 92.8),
        *[(step, 6, 97.2, 94.4, 83.3, 100.0, 93.7) for step in (5, 6)],
    ],
    "resolve_student_records": [
        (1, 50.5, 50.0, 70.0, "Arvale", "a", 3, "", "merged"),
        (2, 60.0, 0.0, 100.0, "Old Arvale", LONG_NOTE, 2, "", "merged"),
        (3, None, 62.0, None, None, " ", 2, "", "merged"),
        (4, None, 80.0, 60.0, "Arvalle", "d", 2, "marks_math", "disputed"),
    ],
    "imputation_spread": [
        _expected_distribution_row("observed", []),
        _expected_distribution_row("mean", [38, 38]),
        _expected_distribution_row("median", [20, 20]),
        _expected_distribution_row("knn", [38, 38]),
    ],
    "imputation_backtest": [
        _expected_error_row("median", [60, 60, 20, 20]),
        _expected_error_row("knn_1", [20, 10, 90, 60]),
        *[
            _expected_error_row(method, [170 / 3, 160 / 3, 40, 30])
            for method in ("mean", "knn_5", "knn_15")
        ],
    ],
    "daily_profile_drift": [
        _expected_drift_row(day, column_index, column_name)
        for day in (DAY, NEXT_DAY)
        for column_index, column_name in enumerate(
            ["marks_math", "marks_science", "attendance_pct"], 1
        )
    ],
    "stream_kurtosis_breaker": [
        (1, "marks_math", 3, 155 / 3, None, False),
        (1, "marks_science", 3, 55 / 3, None, False),
        (
            1,
            "attendance_pct",
            5,
            196.6,
            float(pd.Series([70, 70, 71, 72, 700]).kurtosis()),
            True,
        ),
    ],
    "stream_repair": [
        *[(n, 50, 38.4, 70.0, "Arvale") for n in (10, 11)],
        (12, 55, 0.0, 71.0, "Arvale"),
        (13, 60, 30.0, 72.0, "Arvalle"),
        (14, 60, 30.0, 100.0, "New Town"),
    ],
}


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory):
    results = [
        (
            result_id,
            None,
            school_id,
            None,
            None,
            track,
            *scores,
            None,
            None,
            None,
            hours,
            *[None] * 6,
        )
        for result_id, school_id, track, *scores, hours in RESULTS
    ]
    tables = {
        "students": STUDENTS,
        "student_feed": FEED,
        "term_results": results,
        "city_aliases": list(ALIASES.items()),
    }
    return str(made_up.write_tables(tables, small, tmp_path_factory.mktemp("by_hand")))


@pytest.fixture(scope="module")
def report(spark, folder):
    return lambda name: catalogue()[name](spark, folder)


@pytest.fixture(scope="module")
def whole_reports(report):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda report_name: report(report_name).collect(), name)
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(whole_reports, name):
    assert_rows_equal(whole_reports[name].result(), EXPECTED[name])


def test_preview_is_sorted_with_nulls_last(report):
    actual = [
        (row.student_id, row.marks_science, row.city)
        for row in sorted(report("preview_rows").collect())
    ]
    assert actual == [
        (row[0], row[2], row[4])
        for row in map(STUDENTS.__getitem__, [2, 0, 1, 3, 4, 5, 6, 8, 7])
    ]


def test_missing_patterns_group_rows_by_missing_columns(report):
    rows = sorted(
        report("missing_patterns").collect(), key=lambda row: row.missing_count
    )
    always_missing = set(rows[0].missing_columns.split(","))
    actual = [
        (
            ",".join(
                name
                for name in row.missing_columns.split(",")
                if name not in always_missing
            ),
            *row[1:],
        )
        for row in rows
    ]
    all_missing_pattern = (
        "school_id,track,score_math,score_science,score_reading,study_hours"
    )
    single_row_patterns = [
        ("track", 13),
        ("score_math", 13),
        ("track,study_hours", 14),
        (all_missing_pattern, 18),
    ]
    assert_rows_equal(
        actual,
        [
            ("", 12, 3, 3 / 7),
            *[(*pattern, 1, 1 / 7) for pattern in single_row_patterns],
        ],
    )


def test_adaptive_imputation_uses_median_only_for_column_with_outlier(report):
    assert_rows_equal(
        report("impute_adaptive").where("result_id = 9"),
        [(9, 38.0, 250 / 6, 250 / 6, None, None, None, 2.0, None)],
    )


def test_missingness_bias_is_measured_in_standard_deviations(report):
    expected_shift = (62 - 300 / 7) / float(
        np.std([row[2] for row in STUDENTS], ddof=1)
    )
    actual_df = report("gap_bias").where(
        "column_name = 'marks_math' AND compared_column = 'marks_science'"
    )
    assert_rows_equal(
        actual_df, [("marks_math", "marks_science", 2, 62.0, 300 / 7, expected_shift)]
    )


def test_term_results_are_repaired_with_all_columns_preserved(spark, folder, report):
    repaired_df = report("repair_term_results")
    assert repaired_df.columns == inputs.results(spark, folder).columns
    actual_df = repaired_df.where("result_id IN (3, 6, 7, 9)").select(
        "result_id", "track", "score_math", "score_science", "study_hours"
    )
    assert_rows_equal(
        actual_df,
        [
            (3, "Arts", 10.0, 10.0, 1.0),
            (6, "Science", 45.0, 60.0, 3.0),
            (9, "Arts", 45.0, 48.0, 2.5),
        ],
    )


def test_conflicting_values_are_saved_for_review(spark, folder, tmp_path):
    bundle = register.resolve_students(
        inputs.students(spark, folder), inputs.cities(spark, folder), tmp_path
    )
    assert_rows_equal(
        bundle.read("rival_values"),
        [(4, "marks_math", mark, None, 1) for mark in (20.0, 110.0)],
    )
