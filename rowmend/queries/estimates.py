"""Approximate queries for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.operators import estimates, impute
from rowmend.queries import inputs
from rowmend.scaling.parallel import union_table_reports
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle
from rowmend.sources.tables import read_table, read_tables, row_locator_columns


def approx_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column for four tables, scanning each once."""
    tables = read_tables(
        spark, sf_dir, "students", "term_results", "lineitem", "events"
    )
    return union_table_reports(tables, estimates.approx_profile)


def approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quartiles for every numeric column of the term results."""
    return estimates.approx_quartiles(inputs.results(spark, sf_dir))


def impute_approx_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the term results' continuous columns with approximate medians, save them, and list the imputed cells."""
    columns = [*inputs.SCORE_COLUMNS, "study_hours"]
    results_df = inputs.results(spark, sf_dir)
    with Bundle(spark, new_scratch_path(spark, "fills")).change() as draft:
        fill_values_df = draft.replace(
            "fill_values", estimates.approx_median_fill_values(results_df, columns)
        )
        draft.replace(
            "term_results",
            impute.impute_from_strategies(results_df, fill_values_df, columns),
        )
    return impute.list_gaps_with_strategies(
        results_df, fill_values_df, "result_id", columns
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cities and boilerplate phrases that each account for at least 1% of their column."""
    return estimates.frequent_values(inputs.students(spark, sf_dir))


def approx_period_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct students and records in the feed per day, per month and overall from saved daily sketches."""
    batched_df = school.with_batch_day(inputs.feed(spark, sf_dir))
    sketches = estimates.daily_sketches(
        batched_df, "batch_day", "student_id", school.RECORD_COLUMNS
    )
    saved_sketches = (
        Bundle(spark, new_scratch_path(spark, "sketches"))
        .save({"daily_sketches": sketches})
        .read("daily_sketches")
    )
    return estimates.period_uniqueness(saved_sketches).withColumnRenamed(
        "keys_estimate", "students_estimate"
    )


def sampled_quality_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate completeness and validity of the register's measures from a deterministic 10% sample."""
    students_df = read_table(spark, sf_dir, "students")
    locator_cols = row_locator_columns("students")
    return estimates.sampled_quality(
        students_df, school.RANGE_RULES, chance=0.1, seed=42, place=locator_cols
    )
