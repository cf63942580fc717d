"""Schemas, validation rules and repair settings for the school records that the jobs process."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowmend.functions.columns import require_columns
from rowmend.operators.knn import KnnSettings
from rowmend.operators.repair import RepairSettings
from rowmend.operators.rules import RangeRule
from rowmend.operators.scorecard import QualityChecks

RECORD_SCHEMA = (
    StructType()
    .add("student_id", LongType())
    .add("marks_math", DoubleType())
    .add("marks_science", DoubleType())
    .add("attendance_pct", DoubleType())
    .add("city", StringType())
    .add("teacher_notes", StringType())
)
FEED_SCHEMA = StructType(
    [
        StructField("submission_id", LongType()),
        StructField("school_id", LongType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *RECORD_SCHEMA,
    ]
)

RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
MEASURE_COLUMNS = ("marks_math", "marks_science", "attendance_pct")
REQUIRED_COLUMNS = (*MEASURE_COLUMNS, "city")

RANGE_RULES = tuple(RangeRule(name, 0, 100) for name in MEASURE_COLUMNS)
QUALITY_CHECKS = QualityChecks(RECORD_COLUMNS, RANGE_RULES, label="city")

# The caps are intentionally one-sided: they correct the two known data errors without masking other violations.
REPAIR_SETTINGS = RepairSettings(
    label="city",
    caps=(RangeRule("marks_science", lo=0), RangeRule("attendance_pct", hi=100)),
    median_columns=("attendance_pct",),
    mode_columns=("city",),
    neighbours=KnnSettings(
        MEASURE_COLUMNS,
        ("marks_math", "marks_science"),
        tie_break="student_id",
        unique=False,
    ),
    whole_columns=("marks_math",),
)
WORKBOOK_REPAIR_SETTINGS = replace(
    REPAIR_SETTINGS,
    by=("workbook_id",),
    row_id="sheet_row",
    neighbours=replace(REPAIR_SETTINGS.neighbours, tie_break="sheet_row", unique=True),
)

# Maps city spellings to canonical labels. Used when a job is given no vocabulary table.
DEFAULT_VOCABULARY = {
    "delhi": "Delhi",
    "mumbai": "Mumbai",
    "bangalore": "Bengaluru",
    "bengaluru": "Bengaluru",
    "jaipur": "Jaipur",
}


def conform_to_schema(df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raises a clear error if a column is missing."""
    require_columns(df, schema.names)
    return df.to(schema)


def with_batch_day(feed_df: DataFrame) -> DataFrame:
    """Add ``batch_day``, which groups submissions into batches by the date they were received."""
    return feed_df.withColumn("batch_day", F.to_date("received_at"))


def submission_order_key() -> Column:
    """Return the sort key for a student's submissions: school-reported time (nulls first), then submission ID."""
    return F.struct("submitted_at", "submission_id")
