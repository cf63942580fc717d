"""Data quality scores per table, per group and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators import drift, scorecard
from rowmend.operators.rules import load_range_rules
from rowmend.plans.incremental import score_new_days
from rowmend.queries import inputs
from rowmend.scaling.parallel import union_table_reports
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.replay import day_range_filters
from rowmend.sources.tables import read_tables

SURROGATE_COLUMNS = ("result_id", "submission_id", "received_at")


def completeness_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-column and overall completeness of the students table."""
    return scorecard.completeness_by_column(inputs.students(spark, sf_dir))


def scorecard_any_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five quality scores for three tables with different schemas, using the shared rules table."""
    rules_df = inputs.rule_table(spark, sf_dir)

    def score_table(df: DataFrame) -> DataFrame:
        label_column = "track" if "track" in df.columns else "city"
        checks = scorecard.QualityChecks(
            df.columns, load_range_rules(df, rules_df), label_column, SURROGATE_COLUMNS
        )
        return scorecard.scorecard(df, checks)

    return union_table_reports(
        read_tables(spark, sf_dir, "students", "student_feed", "term_results"),
        score_table,
    )


def scorecard_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the raw records grouped by canonical city to show where bad records originate."""
    students_df = inputs.students(spark, sf_dir).withColumn("home", F.col("city"))
    canonical_df = inputs.cities(spark, sf_dir).canonicalize(students_df, "home")
    return scorecard.scorecard(
        canonical_df, school.QUALITY_CHECKS, ["home"]
    ).withColumnRenamed("home", "city")


def daily_quality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a scorecard per daily batch with the day-over-day change, which helps detect broken exports."""
    return drift.quality_trend(
        school.with_batch_day(inputs.feed(spark, sf_dir)),
        school.QUALITY_CHECKS,
        "batch_day",
    )


def incremental_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a cumulative scorecard for each day, in two incremental runs over disjoint date ranges."""
    feed_df = school.with_batch_day(inputs.feed(spark, sf_dir))
    history_path = new_scratch_path(spark, "history")
    for date_filter in day_range_filters(feed_df, "received_at", periods=2):
        bundle = score_new_days(
            feed_df.filter(date_filter),
            school.QUALITY_CHECKS,
            "batch_day",
            history_path,
        )
    return bundle.read("history")
