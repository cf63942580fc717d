import sys
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmend.functions import keys, numbers, text
from rowmend.functions.columns import require_columns
from tests.support.made_up import CITIES


def test_round_tenth_matches_numpy_and_python_on_ties(table):
    values = [
        numerator / denominator * 100
        for denominator in (8, 16, 400, 2000)
        for numerator in range(denominator)
    ] + [0.15, 0.25, 0.35, -0.45]
    x = F.col("x")
    rounded = (
        table(zip(values), "x double")
        .select(x, numbers.round_tenth_numpy(x), numbers.round_tenth_python(x))
        .collect()
    )
    assert [tuple(row) for row in rounded] == [
        (v, np.round(v, 1), round(v, 1)) for v in values
    ]


def test_round_to_int_rounds_half_to_even(table):
    df = table(zip([0.5, 1.5, 2.5, -2.5, 64.6, None]), "x double")
    assert [
        row[0] for row in df.select(numbers.round_to_int(F.col("x"))).collect()
    ] == [0, 2, 2, -2, 65, None]


def test_format_signed_adds_plus_only_to_positive_values(table):
    formatted_df = table(zip([2.4, 0.0, -0.0, -1.2, 100.0, None]), "x double").select(
        numbers.format_signed(F.col("x"))
    )
    assert [row[0] for row in formatted_df.collect()] == [
        "+2.4",
        "0.0",
        "0.0",
        "-1.2",
        "+100.0",
        None,
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 100], 4.986866),
        ([0, 0, 1, 1], -6),
        ([0.1] * 5, 0),
        ([1, 2, 3, None], None),
        ([], None),
    ],
)
def test_sample_kurtosis(table, values, expected):
    assert table(zip(values), "x double").agg(numbers.sample_kurtosis("x")).first()[
        0
    ] == pytest.approx(expected)


def test_sample_kurtosis_is_numerically_stable_with_large_offset(table):
    values = np.random.default_rng(0).standard_t(5, 500)
    actual = (
        table(zip(values + 1e7), "x double")
        .agg(numbers.sample_kurtosis("x"))
        .first()[0]
    )
    assert actual == pytest.approx(pd.Series(values).kurtosis())


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            "aZéÉßǆяЖ3ज'-.( \t\n\x1f\x85\xa0\u200b\u0301\u3000\U0001f642", max_size=9
        ),
        min_size=50,
    )
)
def test_text_normalisation_matches_python_str_methods(table, texts):
    texts += [city for city in CITIES if city is not None]
    normalised_df = table(zip(texts), "x string").select(
        text.normalise("x"), text.spelling("x"), text.is_blank("x")
    )
    assert normalised_df.collect() == [
        (stripped.title(), stripped.lower(), not stripped)
        for stripped in map(str.strip, texts)
    ]


def test_whitespace_list_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


@pytest.mark.parametrize("make_key", [keys.row_key, keys.fingerprint])
def test_row_keys_match_only_for_equal_rows(table, make_key):
    noon = datetime(2025, 1, 1, 12)
    long_text = "x" * 5000
    distinct_rows = [
        (None, None, None, None),
        ("", None, None, None),
        (None, "", None, None),
        ("ab", "c", 0.0, noon),
        ("a", "bc", 0.0, noon),
        ("a", "bc", 0.0, noon.replace(microsecond=1)),
        (long_text + "a", None, 1.0, None),
        (long_text + "b", None, 1.0, None),
    ]
    df = table(
        [*distinct_rows, *distinct_rows, ("a", "bc", -0.0, noon)],
        "a string, b string, x double, t timestamp_ntz",
    )
    assert df.select(make_key(df, df.columns)).distinct().count() == len(distinct_rows)


def test_require_columns_reports_missing_columns(table):
    with pytest.raises(ValueError, match="required columns: b, c"):
        require_columns(table([], "a int"), ["a", "c", "b"])
