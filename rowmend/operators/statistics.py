"""Summary statistics, and the kurtosis check that selects mean or median imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    add_placeholder_cells,
    unpivot_numeric,
    numeric_columns,
)
from rowmend.functions.numbers import sample_kurtosis
from rowmend.scaling.quantiles import exact_quantiles
from rowmend.scaling.scratch import checkpoint

KURTOSIS_LIMIT = 3.0
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_DESCRIBE_COLUMNS = (
    "column_name",
    "value_count",
    "mean_value",
    "std_dev",
    "min_value",
    *QUARTILES,
    "max_value",
)


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the count, min, max, exact quantiles and ``aggregates`` of ``value`` per group and ``column_name``."""
    unpivoted_df = unpivot_numeric(df, columns, keep=by)
    if not by:
        unpivoted_df = add_placeholder_cells(unpivoted_df, columns)
    return exact_quantiles(
        unpivoted_df, [*by, "column_name"], quantiles, aggregates, few_groups=not by
    )


def _describe_distributions(
    df: DataFrame, columns: Sequence[str] | None = None, *extra_aggs: Column
) -> DataFrame:
    """Compute the :func:`describe` statistics and any ``extra_aggs`` of ``value`` in the same passes."""
    moments = [
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_dev"),
        *extra_aggs,
    ]
    return summarise_columns(
        df, numeric_columns(df) if columns is None else columns, (), QUARTILES, moments
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of the numeric columns."""
    return _describe_distributions(df, columns).select(*_DESCRIBE_COLUMNS)


def describe_with_kurtosis_gate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`describe` and :func:`kurtosis_gate` for the numeric columns in one set of passes."""
    summary_df = checkpoint(
        _describe_distributions(df, None, sample_kurtosis("value").alias("kurtosis"))
    )
    stats_df = summary_df.selectExpr(
        "column_name", "value_count", "kurtosis", "mean_value", "p50 AS median_value"
    )
    return summary_df.select(*_DESCRIBE_COLUMNS), _with_imputation_strategy(
        stats_df, KURTOSIS_LIMIT
    )


def exceeds_kurtosis_limit(kurtosis: Column, limit: float = KURTOSIS_LIMIT) -> Column:
    """Check whether absolute kurtosis exceeds ``limit``, making the mean unreliable. False if kurtosis is undefined."""
    return F.coalesce(F.abs(kurtosis) > limit, F.lit(False))


def kurtosis_gate(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    limit: float = KURTOSIS_LIMIT,
) -> DataFrame:
    """Return the kurtosis, absolute mean-median difference and imputation strategy per group and column."""
    moments = [
        sample_kurtosis("value").alias("kurtosis"),
        F.avg("value").alias("mean_value"),
    ]
    summary_df = summarise_columns(df, columns, by, {"median_value": 0.5}, moments)
    return _with_imputation_strategy(summary_df.drop("min_value", "max_value"), limit)


def _with_imputation_strategy(stats_df: DataFrame, limit: float) -> DataFrame:
    exceeds_limit = exceeds_kurtosis_limit(F.col("kurtosis"), limit)
    return stats_df.withColumns(
        {
            "gap": F.expr("abs(mean_value - median_value)"),
            "tripped": exceeds_limit,
            "strategy": F.when(exceeds_limit, "median").otherwise("mean"),
        }
    )
