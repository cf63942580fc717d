"""Range rules that define the valid values of numeric columns."""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import number, number_sql, numeric_columns


def _format_bound(bound: float) -> str:
    return format(Decimal(repr(bound + 0.0)).normalize(), "f")


def _double_literal(bound: float | None) -> str:
    return "double(NULL)" if bound is None else f"double('{float(bound)!r}')"


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds on a numeric column; ``None`` means unbounded. Missing values never violate a rule."""

    column: str
    lo: float | None = None
    hi: float | None = None

    def __str__(self) -> str:
        lower = "" if self.lo is None else f"{_format_bound(self.lo)} <= "
        upper = "" if self.hi is None else f" <= {_format_bound(self.hi)}"
        return f"{lower}value{upper}"

    def _choose(self, if_low: str, if_high: str, otherwise: str) -> Column:
        value = number_sql(self.column)
        is_low = f"{value} < {_double_literal(self.lo)}"
        is_high = f"{value} > {_double_literal(self.hi)}"
        return F.expr(
            f"CASE WHEN {is_low} THEN {if_low} WHEN {is_high} THEN {if_high} ELSE {otherwise} END"
        )

    @property
    def value(self) -> Column:
        return number(self.column)

    @property
    def too_low(self) -> Column:
        return self._choose("true", "false", "false")

    @property
    def too_high(self) -> Column:
        return self._choose("false", "true", "false")

    @property
    def broken(self) -> Column:
        return self._choose("true", "true", "false")

    @property
    def side(self) -> Column:
        """The violated bound (``low`` or ``high``), or null if there is no violation."""
        return self._choose("'low'", "'high'", "NULL")

    @property
    def valid_value(self) -> Column:
        """The value if it is present and in range, otherwise null."""
        return self._choose("NULL", "NULL", number_sql(self.column))

    @property
    def capped(self) -> Column:
        """The value clamped to the bounds. Avoids ``least`` and ``greatest``, which would also replace nulls."""
        return self._choose(
            _double_literal(self.lo), _double_literal(self.hi), number_sql(self.column)
        )


def load_range_rules(df: DataFrame, rules_df: DataFrame) -> list[RangeRule]:
    """Load the rules for the numeric columns of ``df`` from a table of ``column_name``, ``lo`` and ``hi``.

    Rules are returned in ``df``'s column order. Collects at most one row per column, plus one to detect duplicates.
    """
    names = numeric_columns(df)
    rows = (
        rules_df.filter(F.col("column_name").isin(names))
        .select("column_name", "lo", "hi")
        .take(len(names) + 1)
    )
    bounds = {
        name: [None if x is None or math.isnan(x) else float(x) for x in limits]
        for name, *limits in rows
    }
    if len(bounds) < len(rows):
        raise ValueError("the rule table names a column more than once")
    return [RangeRule(name, *bounds[name]) for name in names if name in bounds]
