"""Queries that impute missing values by median, mode, mean or k-nearest neighbours, and compare those methods."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.operators import fill_quality, impute, knn
from rowmend.plans.publish import impute_daily_batches
from rowmend.queries import inputs
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle

RESULTS_NEIGHBOURHOOD = knn.KnnSettings(
    inputs.SCORE_COLUMNS, inputs.SCORE_COLUMNS, tie_break="result_id"
)

log = logging.getLogger(__name__)


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute four long-tailed columns of the term results with their exact medians."""
    columns = ["score_reading", "study_hours", "days_absent", "fee_due"]
    numeric_df = inputs.results(spark, sf_dir).select("result_id", *columns)
    return impute.impute_median(numeric_df, columns, count_as="cells_filled")


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the categorical columns of the term results with their modes."""
    columns = ["track", "grade_level", "boarder"]
    return impute.impute_mode(
        inputs.results(spark, sf_dir).select("result_id", *columns),
        columns,
        count_as="cells_filled",
    )


def impute_adaptive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the term results with the mean, or the median for heavy-tailed columns, and save the chosen strategies."""
    columns = [
        *inputs.SCORE_COLUMNS,
        "retest_score",
        "max_score",
        "study_hours",
        "days_absent",
    ]
    numeric_df = inputs.results(spark, sf_dir).select("result_id", *columns)
    bundle = Bundle(spark, new_scratch_path(spark, "fills")).save(
        {"decisions": impute.choose_fill_strategies(numeric_df, columns)}
    )
    log.info(
        "each column's kurtosis, strategy and fill value are in the table decisions at %s",
        bundle.location,
    )
    return impute.impute_from_strategies(numeric_df, bundle.read("decisions"), columns)


def impute_by_school(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute study hours and track per school, and report the source of each value."""
    results_df = inputs.results(spark, sf_dir).select(
        "result_id", "school_id", "study_hours", "track"
    )
    imputed_df = impute.impute_by_group(
        results_df, "school_id", ["study_hours"], ["track"]
    )
    report_df = imputed_df.selectExpr(
        "result_id",
        "study_hours",
        "study_hours_source AS hours_source",
        "track",
        "track_source",
    )
    return report_df.replace("group", "school", ["hours_source", "track_source"])


def adaptive_fill_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the feed per daily batch, and list each missing cell with that day's strategy and fill value."""
    feed_df = inputs.feed(spark, sf_dir)
    strategies_df = (
        impute_daily_batches(feed_df, new_scratch_path(spark, "fills"))
        .read("decisions")
        .drop("value_count", "kurtosis")
    )
    batched_df = school.with_batch_day(feed_df)
    return impute.list_gaps_with_strategies(
        batched_df,
        strategies_df,
        "submission_id",
        school.MEASURE_COLUMNS,
        ["batch_day"],
    )


def knn_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest donor submissions for each missing math mark, with their distances."""
    knn_settings = knn.KnnSettings(
        school.MEASURE_COLUMNS, ["marks_math"], tie_break="submission_id"
    )
    neighbours_df = knn.list_neighbours(inputs.feed(spark, sf_dir), knn_settings)
    return neighbours_df.selectExpr(
        "submission_id",
        "neighbour_rank",
        "donor_id",
        "distance",
        "donor_value AS donor_math",
    )


def impute_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the four score columns of the term results from the five nearest neighbours."""
    scores_df = inputs.results(spark, sf_dir).select("result_id", *inputs.SCORE_COLUMNS)
    return knn.impute_knn(scores_df, RESULTS_NEIGHBOURHOOD, count_as="cells_filled")


def imputation_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how each imputation method changes the spread of math scores."""
    return fill_quality.distribution_stats_by_method(
        inputs.results(spark, sf_dir), "score_math", RESULTS_NEIGHBOURHOOD
    )


def imputation_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each imputation method's leave-one-out error on known math scores."""
    results_df = inputs.results(spark, sf_dir)
    return fill_quality.backtest(
        results_df, "score_math", ["score_science", "score_reading"], "result_id"
    )


def gap_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether students missing one measure differ on the others, which would bias constant-value imputation."""
    return fill_quality.gap_bias(inputs.students(spark, sf_dir), school.MEASURE_COLUMNS)
