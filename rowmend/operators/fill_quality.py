"""Diagnostics for choosing an imputation method: missingness bias, effect on the distribution, and prediction error."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    aggregate_into_rows,
    cast_to_double,
    number,
    quoted,
    union_by_name,
)
from rowmend.operators.impute import Imputer
from rowmend.operators.knn import KnnSettings, impute_knn
from rowmend.operators.statistics import describe, summarise_columns
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.nearest import NearestNeighbourSearch, PointIndex
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.quantiles import order_statistics
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics


def gap_bias(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, compare the means of the other columns between its null and non-null rows.

    ``shift`` is the difference between the two groups' means, in standard deviations of the compared
    column. If it is far from 0, values are not missing completely at random and a constant fill will be biased.
    """

    def build_comparison(name: str, other: str) -> dict:
        value = quoted(other)
        null_filter, not_null_filter = (
            f"FILTER (WHERE {quoted(name)} {test})"
            for test in ("IS NULL", "IS NOT NULL")
        )
        return {
            "column_name": name,
            "compared_column": other,
            "gap_rows": F.expr(f"count({value}) {null_filter}"),
            "mean_with_gap": F.expr(f"avg({value}) {null_filter}"),
            "mean_without_gap": F.expr(f"avg({value}) {not_null_filter}"),
            "std_dev": F.stddev_samp(value),
        }

    row_specs = [
        build_comparison(name, other)
        for name in columns
        for other in columns
        if other != name
    ]
    stats_df = aggregate_into_rows(cast_to_double(df, columns), row_specs)
    return stats_df.withColumn(
        "shift", F.expr("try_divide(mean_with_gap - mean_without_gap, std_dev)")
    ).drop("std_dev")


def distribution_stats_by_method(
    df: DataFrame, target: str, settings: KnnSettings
) -> DataFrame:
    """Return a column's count, mean, standard deviation, p25 and p75, as observed and after each imputation method."""

    def fit_constant_imputer() -> Imputer:
        stats_df = summarise_columns(
            df, [target], (), {"median": 0.5}, [F.avg("value").alias("mean")]
        )
        return Imputer(stats_df.select("mean", "median"))

    def run_knn_imputation() -> DataFrame:
        return impute_knn(
            df.withColumn("_observed", number(target)),
            replace(settings, targets=[target]),
        )

    constant_imputer, knn_df = run_concurrently(
        df.sparkSession, fit_constant_imputer, run_knn_imputation
    )
    observed_exprs = [
        f"_observed AS {method}" for method in ("observed", "mean", "median")
    ]
    summary_df = describe(
        constant_imputer.fill(
            knn_df.selectExpr(*observed_exprs, f"{quoted(target)} AS knn")
        )
    )
    return summary_df.selectExpr(
        "column_name AS method", "value_count", "mean_value", "std_dev", "p25", "p75"
    )


def _centre_statistics(cases: DataFrame) -> Lookup:
    """Compute the sum, count and middle order statistics needed for leave-one-out means and medians."""
    lower = "floor(value_count / 2 - 1)"
    upper = "ceil(value_count / 2 - 1)"
    middle_ranks = {
        "lower": lower,
        "after_lower": f"{lower} + 1",
        "upper": upper,
        "after_upper": f"{upper} + 1",
    }
    return Lookup(
        order_statistics(
            cases, ["space"], middle_ranks, [F.sum("value").alias("value_sum")]
        ),
        ["space"],
    )


def _search_unresolved_cases(
    index: PointIndex, block_results: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Find the sorted ``nearest`` list for cases that were not resolved within their own block.

    Only one representative case is queried for each ``crowded`` position (many cases at the same coordinates).
    """
    queries = block_results.filter("NOT settled AND (leads_crowd OR NOT crowded)")
    query_columns = [
        "space",
        *axes,
        "_block",
        "_reach",
        "case_id",
        "value",
        "crowded",
        "leads_crowd",
    ]
    return index.nearest_across_borders(queries.select(query_columns), block_results)


def _with_neighbour_means(cases: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Replace ``nearest`` with the mean of the k nearest neighbours for each k, excluding the case itself."""
    neighbours_df = cases.withColumn(
        "others", F.expr("filter(nearest, near -> near.case_id <> case_id).value")
    )
    mean_sql = "try_divide(aggregate(slice(others, 1, {k}), 0D, (a, b) -> a + b), least({k}, size(others)))"
    return neighbours_df.withColumns(
        {f"knn_{k}": F.expr(mean_sql.format(k=k)) for k in ks}
    ).drop("nearest", "others")


def _with_knn_predictions(
    cases: DataFrame, axes: Sequence[str], ks: Sequence[int], case_count: int
) -> DataFrame:
    """Add ``knn_<k>`` predictions to every case, computed in the same task as its neighbour search.

    The search omits some cases at ``crowded`` positions, so neighbour lists are retained only for
    those positions and joined back to the cases.
    """

    def predict(neighbours_df: DataFrame) -> DataFrame:
        return checkpoint(
            _with_neighbour_means(
                neighbours_df.selectExpr(
                    "*", "if(leads_crowd, nearest, NULL) AS shared"
                ),
                ks,
            )
        )

    index = PointIndex.build(
        cases, NearestNeighbourSearch(axes, ["case_id"], max(ks) + 1), case_count
    )
    block_results = predict(index.nearest_in_own_block())
    results = union_by_name(
        [
            block_results.filter("settled"),
            predict(_search_unresolved_cases(index, block_results, axes)),
        ]
    )
    lookup = Lookup(
        results.filter("leads_crowd").selectExpr(*axes, "shared AS nearest"), axes
    )
    colocated_df = lookup.attach(
        cases if lookup.is_small else lookup.sieve(cases)
    ).filter("nearest IS NOT NULL")
    return union_by_name(
        [results.filter("NOT crowded"), _with_neighbour_means(colocated_df, ks)]
    )


def _prediction_exprs(ks: Sequence[int]) -> dict[str, str]:
    """Return the SQL expression for each method's leave-one-out prediction."""
    return {
        "mean": "try_divide(value_sum - value, value_count - 1)",
        "median": "(if(value > lower, lower, after_lower) + if(value > upper, upper, after_upper)) / 2",
        **{f"knn_{k}": f"knn_{k}" for k in ks},
    }


def backtest(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    row_id: str,
    ks: Sequence[int] = (1, 5, 15),
) -> DataFrame:
    """Compute leave-one-out MAE and RMSE for mean, median and KNN imputation at each k.

    Cases are the distinct non-null combinations of target and features. Without deduplication, a
    case's duplicate would be its nearest neighbour and the KNN error would be underestimated.
    """
    axes = [f"x{i}" for i in range(len(features))]
    complete_df = (
        df.select(quoted(row_id), *map(number, [target, *features]))
        .toDF("row_id", "value", *axes)
        .dropna()
    )
    cases = (
        complete_df.groupBy("value", *axes)
        .agg(F.min("row_id").alias("case_id"))
        .withColumn("space", F.lit(0))
    )
    cases, metrics = checkpoint_with_metrics(cases, cases=F.count("*"))
    stats_lookup, knn_df = run_concurrently(
        df.sparkSession,
        lambda: _centre_statistics(cases),
        lambda: _with_knn_predictions(cases, axes, ks, metrics["cases"]),
    )
    errors_df = stats_lookup.attach(knn_df).selectExpr(
        *[
            f"{prediction} - value AS {method}"
            for method, prediction in _prediction_exprs(ks).items()
        ]
    )
    row_specs = [
        {
            "method": method,
            "case_count": F.count("*"),
            "mae": F.expr(f"avg(abs({method}))"),
            "rmse": F.expr(f"sqrt(avg({method} * {method}))"),
        }
        for method in errors_df.columns
    ]
    return aggregate_into_rows(errors_df, row_specs)
