"""Pass a caller's columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Passthrough:
    """Renames a DataFrame's columns to internal aliases so they can't collide with an operator's intermediate columns.

    ``rows`` holds the aliased columns plus the operator's ``inputs``.
    """

    def __init__(self, table: DataFrame, /, **inputs: Column):
        self._names = {
            f"_given{position}": name for position, name in enumerate(table.columns)
        }
        self.rows = table.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def restore(
        self, df: DataFrame, outputs: dict[str, Column | str] | None = None
    ) -> DataFrame:
        """Restore the original columns and append ``outputs``. An output replaces any column of the same name."""
        output_cols = {
            name.lower(): _as_column(value).alias(name)
            for name, value in (outputs or {}).items()
        }
        original_names = {name.lower() for name in self._names.values()}
        restored_cols = [
            output_cols.get(name.lower(), F.col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return df.select(
            *restored_cols,
            *[
                value
                for name, value in output_cols.items()
                if name not in original_names
            ],
        )


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
