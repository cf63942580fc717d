"""Merge the rows that share a key into one record and report conflicting values.

Conflicts are detected by comparing each column's min and max. Both support partial aggregation before the shuffle, so
even a skewed placeholder key holding a third of all rows shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    nan_to_null,
    numeric_columns,
    quoted,
    stack,
)
from rowmend.scaling.lookup import Lookup


def resolve_records(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with its ``row_count``, ``disputed_columns`` and ``outcome``.

    Each column takes the key's only distinct non-null value, so nulls are filled from other rows. A column with
    conflicting values is set to null and the outcome is ``disputed``. Otherwise it is ``single`` or ``merged``.
    """
    value_cols = {name: quoted(name) for name in df.columns if name != key}
    resolved_cols = [
        F.expr(f"if(min({col}) = max({col}), min({col}), NULL) AS {col}")
        for col in value_cols.values()
    ]
    conflicts = [
        F.when(F.min(col) != F.max(col), name) for name, col in value_cols.items()
    ]
    audit_cols = F.count("*").alias("row_count"), F.concat_ws(",", *conflicts).alias(
        "disputed_columns"
    )
    outcome = F.when(F.col("disputed_columns") != "", "disputed").when(
        F.col("row_count") == 1, "single"
    )
    merged_df = nan_to_null(df).groupBy(quoted(key)).agg(*resolved_cols, *audit_cols)
    return merged_df.withColumn("outcome", outcome.otherwise("merged"))


def rival_values(df: DataFrame, key: str, resolved_df: DataFrame) -> DataFrame:
    """Count the rows for each conflicting value (``rival_number`` or ``rival_text``) per key and ``column_name``."""
    conflicts_df = resolved_df.filter("outcome = 'disputed'").selectExpr(
        quoted(key), "disputed_columns AS _disputed", "row_count AS _rows"
    )
    matched_df = (
        Lookup(conflicts_df, [key], rows_per_key="_rows")
        .attach(nan_to_null(df))
        .filter("_disputed IS NOT NULL")
    )
    numeric_cols = numeric_columns(df)
    null_value = F.lit(None)
    cells = [
        {
            "column_name": name,
            "rival_number": (column(name) if name in numeric_cols else null_value).cast(
                "double"
            ),
            "rival_text": (null_value if name in numeric_cols else column(name)).cast(
                "string"
            ),
        }
        for name in df.columns
        if name != key
    ]
    return (
        stack(matched_df, cells, keep=[key, "_disputed"])
        .filter(
            "find_in_set(column_name, _disputed) > 0 AND (rival_number IS NOT NULL OR rival_text IS NOT NULL)"
        )
        .groupBy(quoted(key), "column_name", "rival_number", "rival_text")
        .agg(F.count("*").alias("row_count"))
    )
