"""Data profiling queries: schema, missing values, distributions and distinct values."""

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.functions.columns import numeric_columns
from rowmend.operators import drift, profile, statistics
from rowmend.queries import inputs
from rowmend.scaling.parallel import union_table_reports
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle
from rowmend.sources.tables import read_tables


def schema_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the shape of the term results and each column's position, type and non-null count."""
    return profile.schema_info(inputs.results(spark, sf_dir))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for each numeric column. The min and max reveal out-of-range values."""
    return union_table_reports(
        read_tables(spark, sf_dir, "students", "term_results"), statistics.describe
    )


def missing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing value count for each term results column that has any."""
    return profile.missing_report(inputs.results(spark, sf_dir))


def missing_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which term results columns are missing together and so can't be imputed from each other."""
    return profile.missing_patterns(inputs.results(spark, sf_dir))


def text_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct values of each text column in the students table, numbered in sorted order."""
    return profile.text_values(inputs.students(spark, sf_dir))


def kurtosis_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose mean or median imputation for each numeric non-ID column based on its kurtosis."""

    def choose_strategies(df: DataFrame) -> DataFrame:
        return statistics.kurtosis_gate(
            df, [name for name in numeric_columns(df) if not name.endswith("_id")]
        )

    return union_table_reports(
        read_tables(spark, sf_dir, "students", "term_results"), choose_strategies
    )


def profile_any_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return one profile of seven tables with unrelated schemas, including nested and long-text columns."""
    table_names = (
        "term_results",
        "student_feed",
        "lineitem",
        "orders",
        "events",
        "documents",
        "embeddings",
    )
    summary_df = union_table_reports(
        read_tables(spark, sf_dir, *table_names), profile.profile
    )
    return (
        Bundle(spark, new_scratch_path(spark, "profiles"))
        .save({"profile_summary": summary_df})
        .read("profile_summary")
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten rows of the students table in a deterministic order, independent of storage layout."""
    return profile.preview(inputs.students(spark, sf_dir))


def daily_profile_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each daily batch's drift from the students table in null rate, median and distribution."""
    feed_df = school.with_batch_day(inputs.feed(spark, sf_dir))
    return drift.profile_drift(
        feed_df, inputs.students(spark, sf_dir), "batch_day", school.MEASURE_COLUMNS
    )
