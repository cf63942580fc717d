"""Median, mean and mode imputation, globally or per group.

Fitting and imputing are separate steps. The fitting functions return *fill values*: a DataFrame with the
grouping columns and one column per imputed column, which can be inspected, saved and applied to other data.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    cast_to_double,
    column,
    nan_to_null,
    number,
    quoted,
    union_by_name,
)
from rowmend.functions.numbers import count_true
from rowmend.operators.statistics import (
    KURTOSIS_LIMIT,
    kurtosis_gate,
    summarise_columns,
)
from rowmend.scaling.lookup import ScalarAggregates, Lookup
from rowmend.scaling.parallel import run_concurrently


def pivot_fill_values(
    stats_df: DataFrame,
    value_column: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot one statistic into fill values, given a report with one row per group and ``column_name``."""
    agg_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col(value_column))).alias(name)
        for name in columns
    ]
    return stats_df.groupBy(*map(quoted, by)).agg(*agg_exprs)


def medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return exact medians as fill values, averaging the two middle values when the count is even."""
    return pivot_fill_values(
        summarise_columns(df, columns, by, {"median": 0.5}), "median", columns, by
    )


def mean_fill_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return means as fill values."""
    return df.groupBy(*map(quoted, by)).agg(
        *[F.avg(number(name)).alias(name) for name in columns]
    )


def modes(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return modes as fill values, breaking ties by the smallest value.

    Values are counted with a grouped aggregation because Spark's ``mode`` would hold all distinct values in one task.
    """
    keys = [quoted(name) for name in by]
    normalised_df = nan_to_null(df)
    counts = [
        normalised_df.groupBy(*keys, quoted(name)).agg(F.count("*").alias("_count"))
        for name in columns
    ]
    mode_exprs = [
        F.expr(
            f"min(struct(-_count, {value} AS value)) FILTER (WHERE {value} IS NOT NULL)"
        )["value"].alias(name)
        for name, value in zip(columns, map(quoted, columns))
    ]
    return union_by_name(counts).groupBy(*keys).agg(*mode_exprs)


def choose_fill_strategies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    limit: float = KURTOSIS_LIMIT,
) -> DataFrame:
    """Return the ``kurtosis``, ``strategy`` (mean, median or none) and ``fill_value`` for each group and column."""
    return kurtosis_gate(df, columns, by, limit).select(
        *map(quoted, by),
        "column_name",
        "value_count",
        "kurtosis",
        F.expr("if(value_count = 0, 'none', strategy)").alias("strategy"),
        F.expr("if(tripped, median_value, mean_value)").alias("fill_value"),
    )


class Imputer:
    """Applies precomputed fill values to any DataFrame with the same columns.

    Fill values are read from the column of the same name, unless ``sources`` maps each target to its source column.
    """

    def __init__(
        self,
        fill_values: DataFrame,
        by: Sequence[str] = (),
        sources: Mapping[str, str] | None = None,
    ):
        self._sources = sources or {
            name: name for name in fill_values.columns if name not in by
        }
        self._spare = {name: f"_fill{i}" for i, name in enumerate(self._sources)}
        renamed_df = fill_values.withColumnsRenamed(
            {self._sources[name]: alias for name, alias in self._spare.items()}
        )
        self._lookup = Lookup(renamed_df, by) if by else ScalarAggregates(renamed_df)

    @property
    def columns(self) -> list[str]:
        return list(self._spare)

    @property
    def is_small(self) -> bool:
        """Whether the fill values can be applied without a shuffle."""
        return self._lookup.is_small

    @property
    def values(self) -> DataFrame:
        return self._lookup.table.withColumnsRenamed(
            {alias: self._sources[name] for name, alias in self._spare.items()}
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Join the fill values to all rows and fill nulls. :func:`apply_imputers` lets complete rows skip the join."""
        fill_exprs = {
            name: F.coalesce(quoted(name), alias) for name, alias in self._spare.items()
        }
        return (
            self._lookup.attach(rows)
            .withColumns(fill_exprs)
            .drop(*self._spare.values())
        )

    def fill(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute missing values. ``count_as`` names a new column with the number of values imputed per row."""
        return apply_imputers(df, [self], count_as)


Step = Callable[[DataFrame], DataFrame]


def apply_imputers(
    df: DataFrame, steps: Sequence[Step], count_as: str | None = None
) -> DataFrame:
    """Apply imputers, and any row-wise transforms between them, in order.

    If any imputer requires a shuffle, the DataFrame is split once so that complete rows bypass all imputers.
    """
    imputers = [step for step in steps if isinstance(step, Imputer)]
    columns = list(
        dict.fromkeys(name for imputer in imputers for name in imputer.columns)
    )
    null_count = count_true(F.isnull(quoted(name)) for name in columns)
    rows = nan_to_null(df).withColumns({count_as: null_count} if count_as else {})
    if all(imputer.is_small for imputer in imputers):
        imputed_df = reduce(DataFrame.transform, steps, rows)
    else:
        complete_df = reduce(
            DataFrame.transform,
            [step for step in steps if step not in imputers],
            rows.filter(null_count == 0),
        )
        imputed_df = reduce(
            DataFrame.transform, steps, rows.filter(null_count > 0)
        ).unionByName(complete_df)
    return imputed_df.withColumns(
        {count_as: column(count_as) - null_count} if count_as else {}
    )


def merge_imputers(imputers: Sequence[Imputer], by: Sequence[str]) -> list[Imputer]:
    """Merge imputers for different columns with the same grouping keys if more than one would require a shuffle."""
    if sum(not imputer.is_small for imputer in imputers) < 2:
        return list(imputers)
    agg_exprs = [
        F.max(quoted(name)).alias(name)
        for imputer in imputers
        for name in imputer.columns
    ]
    return [
        Imputer(
            union_by_name(imputer.values for imputer in imputers)
            .groupBy(*map(quoted, by))
            .agg(*agg_exprs),
            by,
        )
    ]


def impute_median(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Cast numeric columns to double and impute them with their exact medians."""
    return Imputer(medians(df, columns)).fill(cast_to_double(df, columns), count_as)


def impute_mode(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Impute columns of any orderable type with their modes."""
    return Imputer(modes(df, columns)).fill(df, count_as)


def impute_from_strategies(
    df: DataFrame, strategies: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Cast numeric columns to double and impute them from a report with a ``fill_value`` per group and column."""
    return Imputer(pivot_fill_values(strategies, "fill_value", columns, by), by).fill(
        cast_to_double(df, columns)
    )


def list_gaps_with_strategies(
    df: DataFrame,
    strategies: DataFrame,
    row_id: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per missing value, keyed by ``row_id`` and ``column_name``, with its imputation strategy."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(number(name)), name) for name in columns])
    )
    missing_df = df.select(
        quoted(row_id), F.explode(null_columns).alias("column_name"), *map(quoted, by)
    )
    return Lookup(strategies, [*by, "column_name"]).attach(missing_df)


def impute_by_group(
    df: DataFrame,
    group: str,
    median_columns: Sequence[str],
    mode_columns: Sequence[str],
) -> DataFrame:
    """Impute missing values per group to preserve differences between groups.

    Rows with a null group key, and groups with no observed values, fall back to the global statistic.
    A new column ``<column>_source`` records the origin of each value: given, group, table or none.
    """
    methods = [
        method
        for method in ((medians, median_columns), (modes, mode_columns))
        if method[1]
    ]

    def fit_imputers(rows: DataFrame, by: Sequence[str]) -> list[Imputer]:
        def fit_imputer(
            statistic: Callable[..., DataFrame], columns: Sequence[str]
        ) -> Imputer:
            return Imputer(statistic(rows, columns, by), by)

        return merge_imputers(
            run_concurrently(
                df.sparkSession, *[partial(fit_imputer, *method) for method in methods]
            ),
            by,
        )

    keyed_df = df.filter(column(group).isNotNull())
    group_imputers, global_imputers = run_concurrently(
        df.sparkSession,
        partial(fit_imputers, keyed_df, [group]),
        partial(fit_imputers, df, []),
    )
    names = [*median_columns, *mode_columns]
    taggers = {
        source: partial(_tag_fill_source, columns=names, source=source)
        for source in ("given", "group", "table")
    }
    untagged_df = df.withColumns({f"{name}_source": F.lit("none") for name in names})
    return apply_imputers(
        untagged_df,
        [
            taggers["given"],
            *group_imputers,
            taggers["group"],
            *global_imputers,
            taggers["table"],
        ],
    )


def _tag_fill_source(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Set ``<column>_source`` to ``source`` for non-null values that are not yet tagged."""
    for name in columns:
        current_source = column(f"{name}_source")
        needs_tag = (current_source == "none") & column(name).isNotNull()
        df = df.withColumn(
            f"{name}_source", F.when(needs_tag, source).otherwise(current_source)
        )
    return df
