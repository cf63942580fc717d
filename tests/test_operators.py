"""Edge-case tests for individual operators, using schemas other than the school dataset's."""

import math
from datetime import datetime

import numpy as np
import pytest

from rowmend.operators import duplicates, impute, knn, profile, statistics, validity
from rowmend.operators.rules import RangeRule, load_range_rules
from rowmend.operators.scorecard import QualityChecks, scorecard
from rowmend.scaling.nearest import PointIndex
from tests.support.compare import assert_rows_equal

XY_NEIGHBOURHOOD = knn.KnnSettings(["x", "y"], ["y"], tie_break="id")


@pytest.mark.parametrize(
    ("lo", "hi", "text"),
    [
        (0, 100, "0 <= value <= 100"),
        (0.5, None, "0.5 <= value"),
        (None, 1e21, f"value <= {10**21}"),
        (-0.0, 1e-7, "0 <= value <= 0.0000001"),
    ],
)
def test_range_rule_formats_bounds_as_plain_decimals(lo, hi, text):
    assert str(RangeRule("x", lo, hi)) == text


def test_load_range_rules_rejects_duplicate_columns(table):
    with pytest.raises(ValueError, match="more than once"):
        load_range_rules(
            table([], "x int"),
            table(
                [("x", 0, 1), ("x", 0, 2)], "column_name string, lo double, hi double"
            ),
        )


def test_bounds_are_inclusive_and_missing_values_are_not_checked_or_capped(table):
    df = table(enumerate([0, 100, -0.1, 100.1, math.nan, None]), "id int, x double")
    rules = [RangeRule("x", 0, 100)]
    assert_rows_equal(
        validity.validity_detail(df, rules).select("checked", "invalid"), [(4, 2)]
    )
    assert_rows_equal(
        validity.offending_cells(df, rules, "id"),
        [(2, "x", -0.1, "low"), (3, "x", 100.1, "high")],
    )
    assert_rows_equal(
        validity.cap_values(df, rules), enumerate([0.0, 100.0, 0.0, 100.0, None, None])
    )


def test_impute_median_interpolates_for_integer_column(table):
    assert_rows_equal(
        impute.impute_median(table(zip([1, 2, 3, 4, None]), "x int"), ["x"]),
        zip([1.0, 2.0, 3.0, 4.0, 2.5]),
    )


def test_impute_mode_supports_timestamps_and_structs(table):
    mode_row = (datetime(2025, 9, 28, 2, 30), ("bus", None))
    df = table(
        [mode_row, (None, None)],
        "at timestamp_ntz, way struct<means: string, minutes: int>",
    )
    assert_rows_equal(impute.impute_mode(df, df.columns), [mode_row] * 2)


def test_mode_breaks_ties_by_smallest_value(table):
    assert_rows_equal(
        impute.modes(table(zip([*"baccab", None, None, None]), "x string"), ["x"]),
        [("a",)],
    )


@pytest.mark.parametrize(
    ("receiver", "donors", "fill"),
    [
        pytest.param(0, [(1, 10), (50, 30)], 20, id="fewer than five donors"),
        pytest.param(None, [(1, 10), (2, 20), (None, 60)], 30, id="nothing to compare"),
        pytest.param(
            0,
            [(1, 1), (-1, 2), (1, 3), (-1, 4), (1, 5), (-1, 600)],
            3,
            id="ties go to the lowest ids",
        ),
        pytest.param(1e9, [(x, x) for x in range(100)], 97, id="far from everyone"),
        pytest.param(0, [(1, None)], None, id="no value in the column"),
    ],
)
def test_knn_imputation_edge_cases(table, receiver, donors, fill):
    df = table(
        [(-1, receiver, None), *((i, *donor) for i, donor in enumerate(donors))],
        "id int, x double, y double",
    )
    assert knn.impute_knn(df, XY_NEIGHBOURHOOD).filter("id = -1").first().y == fill


@pytest.mark.parametrize("rare_rows", [15, 10_000])
def test_knn_is_exact_with_eight_features_and_skips_indexing_for_rare_null_patterns(
    table, monkeypatch, rare_rows
):
    rng = np.random.default_rng(4)
    columns = list("abcdefgh")
    features = np.where(
        rng.random((1_200, 8)) < 0.06, np.nan, rng.integers(0, 6, (1_200, 8))
    )
    expected = features.copy()
    for row, target in np.argwhere(np.isnan(features)):
        donors = np.flatnonzero(~np.isnan(features[:, target]))
        distances = np.nanmean((features[donors] - features[row]) ** 2, axis=1)
        expected[row, target] = features[
            donors[np.argsort(distances, kind="stable")[:5]], target
        ].mean()

    index_sizes, original_build = [], PointIndex.build
    monkeypatch.setattr(knn, "RARE_PATTERN_ROWS", rare_rows)
    monkeypatch.setattr(
        PointIndex,
        "build",
        lambda *args: index_sizes.append(args[2]) or original_build(*args),
    )
    df = table(
        [(i, *row) for i, row in enumerate(features)],
        ", ".join(["id int", *(f"{column} double" for column in columns)]),
    )
    imputed_df = knn.impute_knn(df, knn.KnnSettings(columns, columns, tie_break="id"))
    assert_rows_equal(
        imputed_df, [(i, *row) for i, row in enumerate(expected.tolist())]
    )
    assert sum(index_sizes) <= (len(columns) * len(features) if rare_rows == 15 else 0)


def test_profiling_and_scoring_support_arbitrary_column_names_and_types(table):
    schema = "`a.b` float, `value` map<string, int>, `count` binary, `x ``y` string, column_name array<double>"
    rows = [
        (1, {"a": 1, "b": 2}, b"\0", "x", [math.nan]),
        (1, {"b": 2, "a": 1}, b"\0", "x", [math.nan]),
        (math.nan, {}, b"", "X", None),
    ]
    df = table(rows, schema)
    expected_counts = [
        ("a.b", 1, 1),
        ("value", 0, 2),
        ("count", 0, 2),
        ("x `y", 0, 2),
        ("column_name", 1, 1),
    ]
    assert_rows_equal(
        profile.profile(df).select("column_name", "missing_count", "unique_values"),
        expected_counts,
    )
    assert_rows_equal(
        profile.text_values(df), [("x `y", "X", 1, 2), ("x `y", "x", 2, 2)]
    )
    assert_rows_equal(
        statistics.describe(df).select("column_name", "value_count", "p50"),
        [("a.b", 2, 1.0)],
    )
    assert_rows_equal(
        duplicates.uniqueness_summary(df, ["x `y"]).select("surplus_rows"), [(1,)]
    )
    scorecard_df = scorecard(
        df, QualityChecks(df.columns, [RangeRule("a.b", hi=0)], "x `y")
    )
    assert_rows_equal(scorecard_df, [(3, 86.7, 0.0, 66.7, 50.0, 50.8)])


def test_summaries_are_empty_without_numeric_or_text_columns(table):
    boolean_df = table([(True,)], "flag boolean")
    assert (
        statistics.describe(boolean_df).count()
        == profile.text_values(boolean_df).count()
        == 0
    )
