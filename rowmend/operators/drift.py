"""Detect data drift by comparing each batch of a feed with a baseline table and with the previous batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import unpivot_numeric, quoted, union_by_name
from rowmend.functions.numbers import round_tenth_numpy
from rowmend.operators.scorecard import QualityChecks, scorecard
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.ordering import add_running_total
from rowmend.scaling.scratch import checkpoint


def quality_trend(df: DataFrame, checks: QualityChecks, period_col: str) -> DataFrame:
    """Return a scorecard per period, with the ``overall_change`` from the previous period."""
    # An unpartitioned window is safe here because there is only one row per period.
    previous_score = F.lag("overall").over(Window.orderBy(quoted(period_col)))
    return scorecard(df, checks, [period_col]).withColumn(
        "overall_change", round_tenth_numpy(F.col("overall") - previous_score)
    )


def _cumulative_counts(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's cumulative ``own`` count and the baseline's cumulative share at each step of its CDF.

    Each batch value produces two steps, sorted just before and just after the same value in the baseline.
    """
    steps = (
        cells.groupBy(*map(quoted, group_cols), "value")
        .count()
        .withColumn(
            "step",
            F.expr(
                "explode(if(in_batch AND value IS NOT NULL, array(-1, 1), array(0)))"
            ),
        )
        .withColumn("gaps", F.expr("if(value IS NULL, count, 0)"))
        .withColumn("own", F.expr("if(value IS NULL OR step < 0, 0, count)"))
        .withColumn("base", F.expr("if(value IS NULL OR in_batch, 0, count)"))
        .drop("count")
    )
    with_baseline = add_running_total(
        steps, ["value", "step"], "base", "base_so_far", by=["column_name"]
    )
    with_baseline = with_baseline.withColumn(
        "base_share", F.try_divide("base_so_far", "group_total")
    )
    with_baseline = with_baseline.drop("base", "base_so_far", "group_total")
    return add_running_total(
        with_baseline, ["value", "step"], "own", "own_so_far", by=group_cols
    )


def profile_drift(
    batches: DataFrame, baseline: DataFrame, batch_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each batch and column with the baseline: null rates, medians and ``distribution_gap``.

    ``distribution_gap`` is the exact Kolmogorov-Smirnov distance. Only the baseline CDF changes between
    consecutive batch values, so the maximum distance occurs at a batch value or just before it.
    A single running count over all values therefore covers every batch, which avoids a cross join
    of the baseline with the batches.
    """
    batch_cells = unpivot_numeric(batches, columns, keep=[batch_col]).withColumn(
        "in_batch", F.lit(True)
    )
    baseline_cells = unpivot_numeric(baseline, columns).withColumn(
        "in_batch", F.lit(False)
    )
    group_cols = ["column_name", "in_batch", batch_col]
    lower, upper = (
        f"min(value) FILTER (WHERE own_so_far > {round_fn}((group_total - 1) / 2))"
        for round_fn in ("floor", "ceil")
    )
    stats_df = checkpoint(
        _cumulative_counts(union_by_name([batch_cells, baseline_cells]), group_cols)
        .groupBy(*map(quoted, group_cols))
        .agg(
            F.expr("sum(gaps) / sum(gaps + own) AS missing_share"),
            F.expr(f"({lower} + {upper}) / 2 AS median_value"),
            F.expr(
                "max(abs(try_divide(own_so_far, group_total) - base_share)) AS distribution_gap"
            ),
        )
    )
    baseline_stats = stats_df.filter("NOT in_batch").selectExpr(
        "column_name",
        "missing_share AS baseline_missing_share",
        "median_value AS baseline_median",
    )
    joined_df = Lookup(baseline_stats, ["column_name"]).attach(
        stats_df.filter("in_batch")
    )
    metric_cols = [
        "missing_share",
        "baseline_missing_share",
        "median_value",
        "baseline_median",
        "distribution_gap",
    ]
    return joined_df.select(quoted(batch_col), "column_name", *metric_cols)
