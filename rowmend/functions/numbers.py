"""Rounding and arithmetic helpers for quality scores.

Scores are rounded to one decimal place and often fall on a tie, where the last bit of a double
decides the result. Sums are therefore evaluated left to right, never with an aggregate whose order
is nondeterministic.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenth_numpy(value: Column) -> Column:
    """Round to one decimal like NumPy: multiply by 10, round half to even, divide by 10. 0.15 gives 0.2."""
    return F.rint(value * 10) / 10


def round_tenth_python(value: Column) -> Column:
    """Round to one decimal like Python, based on the exact binary value. 0.15 gives 0.1."""
    scaled = value * 10
    # Multiplying by 8 and by 2 is exact, which recovers the rounding error from multiplying by 10.
    error = (value * 8 - scaled) + value * 2
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return F.rint(F.when(is_tie, scaled + F.signum(error) / 4).otherwise(scaled)) / 10


def round_to_int(value: Column) -> Column:
    """Round half to even and cast to bigint."""
    return F.rint(value).cast("bigint")


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the columns, summed left to right."""
    return reduce(operator.add, values) / len(values)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return reduce(
        operator.add,
        [F.when(condition, 1).otherwise(0) for condition in conditions],
        F.lit(0),
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal, or null if ``denominator`` is 0."""
    return round_tenth_numpy(F.try_divide(numerator, denominator) * 100)


def complement_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one minus the ratio as a percentage rounded to one decimal, or null if ``denominator`` is 0."""
    return round_tenth_numpy((1 - F.try_divide(numerator, denominator)) * 100)


def default_to_full_score(score: Column) -> Column:
    """Replace a null score with 100, since a check with no input has no violations."""
    return F.coalesce(score, F.lit(100.0))


def format_signed(delta: Column) -> Column:
    """Format to one decimal, with a plus sign only for positive values: ``+2.4``, ``0.0``, ``-1.2``."""
    return F.concat(
        F.when(delta > 0, "+").otherwise(""), delta.cast("decimal(20,1)").cast("string")
    )


def sample_kurtosis(value: Column | str) -> Column:
    """Aggregate to the bias-corrected excess kurtosis: null for fewer than four values, 0 if all are equal.

    Spark's ``kurtosis`` is the population statistic. For 1, 2, 3, 4, 100 it gives 0.25 while the
    sample statistic gives 4.99, enough to change whether a column is classified as heavy-tailed.
    """
    n = F.count(value).cast("double")
    corrected = F.try_divide(
        ((n + 1) * F.kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return F.when(
        n >= 4, F.when(F.min(value) == F.max(value), 0.0).otherwise(corrected)
    )
