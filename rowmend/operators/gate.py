"""Data quality gate that passes or quarantines each row and records all of its violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import nan_to_null, quoted, stack
from rowmend.functions.numbers import count_true
from rowmend.functions.text import is_blank
from rowmend.operators.rules import RangeRule
from rowmend.scaling.copies import count_copies, repeat_rows

ROUTES = ("passed", "quarantined")


def _build_violation_exprs(
    required: Sequence[str], rules: Sequence[RangeRule]
) -> list[Column]:
    range_checks = {rule.column: rule.side for rule in rules}
    violations = []
    for name in dict.fromkeys([*required, *range_checks]):
        violation = F.when(
            F.isnull(quoted(name)) & F.lit(name in required), "missing"
        ).otherwise(range_checks.get(name))
        violations.append(F.concat(F.lit(f"{name}:"), violation))
    return violations


def _assign_routes(df: DataFrame, violations: Sequence[Column]) -> DataFrame:
    reasons = F.concat_ws(",", *violations)
    return df.withColumns(
        {
            "route": F.when(reasons == "", ROUTES[0]).otherwise(ROUTES[1]),
            "reasons": reasons,
        }
    )


def route_rows(
    df: DataFrame, required: Sequence[str], rules: Sequence[RangeRule]
) -> DataFrame:
    """Add ``route`` and ``reasons``, such as ``marks_math:low,city:missing``. Supports streaming DataFrames.

    Reasons follow the order of ``required``, then the order of the remaining rules.
    """
    return _assign_routes(nan_to_null(df), _build_violation_exprs(required, rules))


def route_rows_and_copies(
    df: DataFrame, required: Sequence[str], rules: Sequence[RangeRule]
) -> DataFrame:
    """Like :func:`route_rows`, but append the reason ``duplicate`` to all but one of each set of identical rows."""
    original = {"_count": F.lit(1).cast("long"), "_fault": F.lit(None).cast("string")}
    duplicates = {"_count": F.expr("copies - 1"), "_fault": "duplicate"}
    flagged_df = repeat_rows(
        stack(count_copies(df), [original, duplicates], keep=df.columns),
        F.col("_count"),
    )
    return _assign_routes(
        flagged_df, [*_build_violation_exprs(required, rules), F.col("_fault")]
    ).drop("_count", "_fault")


def add_release_verdict(
    df: DataFrame, text_column: str, required: Sequence[str], rules: Sequence[RangeRule]
) -> DataFrame:
    """Deduplicate rows and add a ``verdict`` on whether their free text can be released.

    Consumers of the text assume the accompanying values are correct, so it is ``released`` only if they
    are complete and in range. Otherwise the verdict is ``incomplete``, ``out_of_range`` or ``no_notes``.
    """
    verdict = (
        F.when(
            count_true(F.isnull(quoted(name)) for name in required) > 0, "incomplete"
        )
        .when(count_true(rule.broken for rule in rules) > 0, "out_of_range")
        .when(is_blank(quoted(text_column)), "no_notes")
        .otherwise("released")
    )
    return nan_to_null(df).distinct().withColumn("verdict", verdict)
