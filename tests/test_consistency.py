"""Tests for counting distinct labels in text columns without normalising every value."""

import sys
from itertools import product

from pyspark.sql import functions as F

from rowmend.functions.text import WHITE_SPACE, fold_case, normalise
from rowmend.operators import labels
from rowmend.scaling.scratch import stage
from tests.support.compare import assert_rows_equal


def test_normalise_preserves_case_folded_value(table):
    cased_letters = [
        letter
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter.lower() != letter.upper()
    ]
    texts = [
        (template.format(letter),)
        for letter in cased_letters
        for template in ("{}", "a{}", "{}a", "a{}a", " -{0}{0}'a\t")
    ]
    staged_df = stage(table(texts, "text string"))
    assert_rows_equal(
        staged_df.filter(fold_case("text") != fold_case(normalise("text"))), []
    )


def test_fold_case_ignores_leading_and_trailing_whitespace(table):
    templates = ("{}a b", "a b{}", "{0} a b {0}", "é{}", "{}é", "{}")
    padded = [
        (template.format(space),)
        for space in ["", *WHITE_SPACE]
        for template in templates
    ]
    folded_df = (
        stage(table([*padded, (None,)], "text string"))
        .select(fold_case("text"))
        .distinct()
    )
    assert_rows_equal(folded_df, [("AB",), ("É",), ("",), (None,)])


def test_fold_case_skips_strip_for_unpadded_text(table, monkeypatch):
    monkeypatch.setattr(
        "rowmend.functions.text.strip",
        lambda _: F.raise_error("text was stripped").cast("string"),
    )
    # Synthetic test data.
    notes_df = table([("Didn’t hand it in.",), ("Très bien",)], "note string")
    assert_rows_equal(
        notes_df.select(fold_case("note")), [("DIDN’THANDITIN.",), ("TRÈSBIEN",)]
    )


def test_distinct_counts_match_full_normalisation(table):
    # Synthetic test data: letters with irregular case mappings, whitespace, blank strings, nulls and duplicates.
    texts = [
        *map("".join, product(["", *"sSßẞſiIıİσςΣ-' \u00a0\u0307"], repeat=3)),
        "-ŉ",
        "- ʼn",
        None,
        None,
    ]
    df = table(
        [(text, text and text[:1], None) for text in texts],
        "a string, b string, gaps string",
    )
    expected_counts = [
        (
            column,
            *df.agg(
                F.count_distinct(column), F.count_distinct(normalise(column))
            ).first(),
        )
        for column in "ab"
    ]
    actual_df = labels.consistency_by_column(df).select(
        "column_name", "distinct_raw", "distinct_normalised"
    )
    assert_rows_equal(actual_df, [*expected_counts, ("gaps", 0, 0)])


def test_handles_tables_without_rows_or_text_columns(table):
    assert_rows_equal(
        labels.consistency_by_column(table([], "city string")),
        [("city", 0, 0, 0, 100.0)],
    )
    assert_rows_equal(labels.consistency_by_column(table([(1,)], "id long")), [])


def test_skips_normalisation_for_values_without_variants(table, monkeypatch):
    def normalise_or_raise_on_notes(column: str):
        return F.when(
            F.col(column).startswith("Note"), F.raise_error("a note was normalised")
        ).otherwise(normalise(column))

    monkeypatch.setattr(labels, "normalise", normalise_or_raise_on_notes)
    df = table(
        [("delhi", "Note one."), ("DELHI ", "Note two."), ("Pune", "Note two.")],
        "city string, note string",
    )
    assert_rows_equal(
        labels.consistency_by_column(df),
        [("city", 3, 2, 1, 66.7), ("note", 2, 2, 0, 100.0)],
    )
