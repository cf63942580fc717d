"""Schema-driven data profiling: table shape, missing values and distinct values.

Missing means null or NaN. Blank strings, empty arrays and structs of nulls are not missing.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    local_table,
    nan_to_null,
    number,
    numeric_columns,
    quoted,
    stack,
    unpivot_text,
    text_columns,
    union_by_name,
)
from rowmend.functions.keys import compact_key
from rowmend.functions.numbers import percent, total
from rowmend.scaling.ordering import add_row_numbers
from rowmend.scaling.scratch import checkpoint_with_metrics, save_with_metrics


def _sum_counts_per_column(df: DataFrame, counts: Sequence[DataFrame]) -> DataFrame:
    """Return one row per column of ``df`` with its name, position, type and summed ``counts``."""
    positions = local_table(
        df.sparkSession, zip(range(len(df.columns))), "column_position int"
    )
    count_columns = counts[0].drop("column_position").columns
    totals = (
        union_by_name([positions, *counts])
        .groupBy("column_position")
        .agg(*[total(n).alias(n) for n in count_columns])
    )
    name, dtype = (
        F.get(F.lit(list(labels)), "column_position") for labels in zip(*df.dtypes)
    )
    return totals.select(
        name.alias("column_name"),
        "column_position",
        dtype.alias("dtype"),
        *count_columns,
    )


def schema_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and non-missing count, with the table's row and column counts."""
    non_null_counts = F.array(*[F.count(quoted(name)) for name in df.columns])
    counts = nan_to_null(df).agg(
        non_null_counts.alias("present"), F.count("*").alias("row_count")
    )
    by_position = counts.select(
        F.posexplode("present").alias("column_position", "present_count"), "row_count"
    )
    return _sum_counts_per_column(df, [by_position]).withColumn(
        "column_count", F.lit(len(df.columns))
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``missing_count`` and ``missing_pct``."""
    counts = schema_info(df).withColumn(
        "missing_count", F.expr("row_count - present_count")
    )
    return counts.select(
        "column_name",
        "missing_count",
        percent("missing_count", "row_count").alias("missing_pct"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Return :func:`missing_counts` for only the columns with missing values."""
    return missing_counts(df).filter("missing_count > 0")


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return each combination of missing columns with its row count and fraction of all rows."""
    null_flags = [
        F.isnull(quoted(name)).alias(f"gap{i}") for i, name in enumerate(df.columns)
    ]
    counts = nan_to_null(df).groupBy(*null_flags).agg(F.count("*").alias("row_count"))
    counts, metrics = checkpoint_with_metrics(counts, rows=total("row_count"))
    missing_columns = F.array_compact(
        F.array(*[F.when(F.col(f"gap{i}"), name) for i, name in enumerate(df.columns)])
    )
    return counts.select(
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(missing_columns).alias("missing_count"),
        "row_count",
        F.try_divide("row_count", F.lit(metrics["rows"])).alias("row_share"),
    )


def _unpivot_by_type(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Unpivot to one row per cell, with ``column_position`` and a column per data type (``value0``, ``value1``, ...)."""
    values = df.select(*[compact_key(df.schema[i]) for i in positions]).toDF(
        *[f"cell{i}" for i in positions]
    )
    dtypes = dict.fromkeys(field.dataType for field in values.schema)
    projections = [
        {"column_position": position}
        | {
            f"value{n}": column(field.name) if field.dataType == dtype else None
            for n, dtype in enumerate(dtypes)
        }
        for position, field in zip(positions, values.schema)
    ]
    return stack(values, projections)


def _distinct_value_counts(
    df: DataFrame, positions: Sequence[int], count_rows: bool
) -> DataFrame:
    """Return partial counts for each distinct value of the given columns, to be summed per column."""
    unpivoted = _unpivot_by_type(df, positions)
    is_missing = " AND ".join(f"{name} IS NULL" for name in unpivoted.columns[1:])
    if not count_rows:
        return (
            unpivoted.filter(f"NOT ({is_missing})")
            .distinct()
            .selectExpr("column_position", "1 AS unique_values")
        )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr(
            "column_position",
            "count AS row_count",
            f"if({is_missing}, count, 0) AS missing_count",
            f"if({is_missing}, 0, 1) AS unique_values",
        )
    )


def _save_and_count(save: Callable[[DataFrame], DataFrame], df: DataFrame) -> DataFrame:
    """Write ``df`` and return each column's row and missing counts, collected during the write."""
    numeric_names = numeric_columns(df)
    values = [
        number(name) if name in numeric_names else column(name) for name in df.columns
    ]
    non_null_counts = {f"present{i}": F.count(value) for i, value in enumerate(values)}
    _, metrics = save_with_metrics(save, df, rows=F.count("*"), **non_null_counts)
    counts = [
        (i, metrics["rows"], metrics["rows"] - metrics[name], 0)
        for i, name in enumerate(non_null_counts)
    ]
    schema = (
        "column_position int, row_count long, missing_count long, unique_values int"
    )
    return local_table(df.sparkSession, counts, schema)


def profile(
    df: DataFrame, save: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Profile columns of any type: ``dtype``, ``row_count``, missing values and exact ``unique_values``.

    Columns are unpivoted by data type, so each is read once and each shuffled row holds one value.
    Multiple ``count_distinct`` calls in one aggregation would pad every value to the table's width.

    If the table will be written anyway, pass the writer as ``save`` to collect row and missing counts during
    the write. Distinct values then need no row counter, leaving room for all numeric columns to share one scan.
    """
    shared_scan_columns = numeric_columns(df) if save else []
    scan_groups = defaultdict(list)
    for position, field in enumerate(df.schema):
        scan_groups[
            "numbers" if field.name in shared_scan_columns else field.dataType
        ].append(position)
    normalised = nan_to_null(df)
    counts = [_save_and_count(save, df)] if save else []
    counts += [
        _distinct_value_counts(normalised, positions, count_rows=not save)
        for positions in scan_groups.values()
    ]
    totals = _sum_counts_per_column(df, counts)
    missing_pct = percent("missing_count", "row_count").alias("missing_pct")
    return totals.select(
        "column_name",
        "dtype",
        "row_count",
        "missing_count",
        missing_pct,
        "unique_values",
    )


def schema_info_from_profile(
    profile_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Derive :func:`schema_info` from the :func:`profile` of a table with the given columns."""
    return profile_df.select(
        "column_name",
        (F.array_position(F.lit(list(columns)), F.col("column_name")) - 1)
        .cast("int")
        .alias("column_position"),
        "dtype",
        F.expr("row_count - missing_count AS present_count"),
        "row_count",
        F.lit(len(columns)).alias("column_count"),
    )


def text_values(df: DataFrame) -> DataFrame:
    """Return one row per distinct value of each text column, numbered from 1 in code point order."""
    values = unpivot_text(df, text_columns(df)).filter("value IS NOT NULL").distinct()
    numbered = add_row_numbers(
        values, ["value"], "sort_position", by=["column_name"], start=1
    )
    return numbered.withColumnsRenamed(
        {"value": "text_value", "group_total": "unique_values"}
    )


def most_frequent_values(df: DataFrame, column_name: str, limit: int) -> list:
    """Return the ``limit`` most frequent non-null values of a column, breaking ties by ascending value."""
    counts = (
        df.select(column(column_name).alias("value")).dropna().groupBy("value").count()
    )
    return [
        row["value"]
        for row in counts.orderBy(F.desc("count"), "value").limit(limit).collect()
    ]


def preview(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows ordered by all columns, nulls last, with their ``row_position``."""
    order = [F.asc_nulls_last(quoted(name)) for name in df.columns]
    first_rows = nan_to_null(df).orderBy(*order).limit(limit)
    return first_rows.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).alias("row_position"), "*"
    )
