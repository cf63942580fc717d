"""Multivariate outlier detection for rows that pass every range rule.

All detectors expect rows with no null features, as returned by :func:`select_valid_rows`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowmend.functions.columns import quoted
from rowmend.operators.rules import RangeRule


def select_valid_rows(
    df: DataFrame, key_columns: Sequence[str], rules: Sequence[RangeRule]
) -> DataFrame:
    """Return the distinct combinations of key and rule columns where every rule column is non-null and in range."""
    masked_df = df.select(
        *map(quoted, key_columns),
        *[rule.valid_value.alias(rule.column) for rule in rules]
    )
    return masked_df.dropna(subset=[quoted(rule.column) for rule in rules]).distinct()
