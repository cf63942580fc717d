"""Detect, score and cap values that violate range rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    aggregate_into_rows,
    column,
    local_table,
    nan_to_null,
    quoted,
    stack,
)
from rowmend.functions.numbers import (
    count_true,
    row_mean,
    default_to_full_score,
    complement_percent,
    round_tenth_numpy,
)
from rowmend.operators.rules import RangeRule


def rule_score(invalid_count: Column | str, checked_count: Column | str) -> Column:
    """Return the percentage of checked cells that satisfy a rule."""
    return default_to_full_score(complement_percent(invalid_count, checked_count))


def validity_score(rule_scores: Sequence[Column]) -> Column:
    """Return the unweighted mean of the already rounded rule scores."""
    return round_tenth_numpy(row_mean(rule_scores)) if rule_scores else F.lit(100.0)


def add_range_flags(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Add the non-null flags ``<column>_low`` and ``<column>_high`` for each rule."""
    flags = {}
    for rule in rules:
        flags |= {
            f"{rule.column}_low": rule.too_low,
            f"{rule.column}_high": rule.too_high,
        }
    return nan_to_null(df).withColumns(flags)


def offending_cells(
    df: DataFrame, rules: Sequence[RangeRule], row_id: str
) -> DataFrame:
    """Return one row per out-of-range cell, with ``row_id``, ``column_name``, ``cell_value`` and ``side``."""
    prefilter = F.lit(False)
    for rule in rules:
        # Plain comparisons allow predicate pushdown, so the scan can skip row groups that are entirely in range.
        prefilter |= (column(rule.column) < F.lit(rule.lo)) | (
            column(rule.column) > F.lit(rule.hi)
        )
    cells = [
        {
            "row_id": column(row_id),
            "column_name": rule.column,
            "cell_value": rule.value,
            "side": rule.side,
        }
        for rule in rules or [RangeRule(row_id)]
    ]
    return stack(df.filter(prefilter), cells).filter("side IS NOT NULL")


def validity_detail(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Return each rule's ``checked`` and ``invalid`` cell counts and score, alongside the table-level score."""
    if not rules:
        metrics_schema = (
            "checked long, invalid long, validity_pct double, table_validity_pct double"
        )
        return local_table(
            df.sparkSession, [], f"column_name string, rule string, {metrics_schema}"
        )
    counts = df.agg(
        *[F.count(rule.value).alias(f"checked{i}") for i, rule in enumerate(rules)],
        *[F.count_if(rule.broken).alias(f"invalid{i}") for i, rule in enumerate(rules)],
    )
    return validity_of_tallies(counts, rules)


def validity_of_tallies(counts: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Compute :func:`validity_detail` from a single row of ``checked<i>`` and ``invalid<i>`` counts for each rule."""
    scores = [rule_score(f"invalid{i}", f"checked{i}") for i in range(len(rules))]
    rows = [
        {
            "column_name": rule.column,
            "rule": str(rule),
            "checked": F.col(f"checked{i}"),
            "invalid": F.col(f"invalid{i}"),
            "validity_pct": scores[i],
            "table_validity_pct": F.col("overall"),
        }
        for i, rule in enumerate(rules)
    ]
    return stack(counts.withColumn("overall", validity_score(scores)), rows)


def cap_values(
    df: DataFrame, rules: Sequence[RangeRule], count_as: str | None = None
) -> DataFrame:
    """Clamp values to their rule's bounds, as doubles. Missing values stay missing.

    ``count_as`` names a new column for the number of cells capped in each row.
    """
    count_col = (
        {count_as: count_true(rule.broken for rule in rules)} if count_as else {}
    )
    return df.withColumns({rule.column: rule.capped for rule in rules} | count_col)


def cap_audit(
    df: DataFrame, caps: Sequence[RangeRule], rules: Sequence[RangeRule]
) -> DataFrame:
    """For each cap, report the cells changed, the resulting min and max, and the remaining violations of ``rules``."""
    rules_by_column = {rule.column: rule for rule in rules}
    flagged_df = df.withColumns(
        {f"_capped{i}": cap.broken for i, cap in enumerate(caps)}
    )
    rows = [
        {
            "column_name": cap.column,
            "cells_capped": F.count_if(f"_capped{i}"),
            "min_after": F.min(quoted(cap.column)),
            "max_after": F.max(quoted(cap.column)),
            "still_invalid": F.count_if(rules_by_column.get(cap.column, cap).broken),
        }
        for i, cap in enumerate(caps)
    ]
    return aggregate_into_rows(cap_values(flagged_df, caps), rows)
