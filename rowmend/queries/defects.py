"""Queries that inject known defects into real tables and count defects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators import inject
from rowmend.plans import generate
from rowmend.queries import inputs


def inject_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's measures with math nulled in exactly 3/40 of the rows, and attendance in a disjoint 3/40."""
    measures_df = inputs.feed(spark, sf_dir).select(
        "submission_id", *school.MEASURE_COLUMNS
    )
    return inject.inject_nulls(
        measures_df, "submission_id", generate.MISSING_RATES, seed=42
    )


def inject_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the register with science set to -10 for students in the feed, and attendance to 141 where math >= 90."""
    submitted_ids = inputs.feed(spark, sf_dir).select("student_id")
    corrupted_df = inject.inject_value_by_key(
        inputs.students(spark, sf_dir), "marks_science", -10, submitted_ids
    )
    return inject.inject_value(
        corrupted_df, "attendance_pct", 141, F.col("marks_math") >= 90
    )


def inject_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the register with a duplicate of each row whose attendance is below 60."""
    return inject.inject_duplicates(
        inputs.students(spark, sf_dir), F.col("attendance_pct") < 60
    )


def defect_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the register's nulls, out-of-range values, duplicates and distinct city spellings in a single row."""
    return generate.defect_summary(inputs.students(spark, sf_dir))
