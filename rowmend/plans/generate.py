"""Stage 1: generate a reproducible synthetic student table of any size, with known data quality defects."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators.inject import (
    inject_duplicates,
    inject_nulls_by_index,
    inject_value,
    generate_synthetic_table,
)
from rowmend.operators.profile import most_frequent_values
from rowmend.operators.rules import RangeRule
from rowmend.operators.scorecard import QualityChecks, tally
from rowmend.scaling.parallel import run_concurrently
from rowmend.sources.bundle import Bundle

# Defects per class of 40: null rates, row positions with out-of-range values, and duplicated row positions.
CLASS_SIZE = 40
MISSING_RATES = {
    "marks_math": Fraction(3, CLASS_SIZE),
    "attendance_pct": Fraction(3, CLASS_SIZE),
}
OUT_OF_RANGE_VALUES = {6: ("marks_science", -10), 3: ("attendance_pct", 141)}
DUPLICATED_POSITIONS = (8, 24)

# Value pools to sample from: integer marks and percentages, and deliberately inconsistent city spellings.
MARKS_RANGE = range(30, 100)
ATTENDANCE_RANGE = range(55, 100)
CITIES = (
    "Delhi",
    "delhi ",
    "Mumbai",
    "mumbai",
    "Bangalore",
    "Bengaluru",
    "bangalore ",
    "Jaipur",
)
NOTES = tuple(
    f"{progress} in {topic} this term."
    for progress in ("Doing well", "Catching up", "Needs help")
    for topic in ("geometry", "fractions", "biology", "lab work", "homework")
)


def generate_dirty_records(
    spark: SparkSession,
    rows: int,
    seed: int,
    cities: Sequence[str],
    notes: Sequence[str],
) -> DataFrame:
    """Generate ``rows`` student records, then inject nulls, out-of-range values and duplicates, in that order."""
    pools = dict(
        zip(
            school.RECORD_COLUMNS[1:],
            (MARKS_RANGE, MARKS_RANGE, ATTENDANCE_RANGE, cities, notes),
        )
    )
    df = generate_synthetic_table(spark, rows, "student_id", pools, seed)
    df = inject_nulls_by_index(df, "student_id", rows, MISSING_RATES, seed).drop(
        "blanked"
    )
    position_in_class = F.col("student_id") % CLASS_SIZE
    for position, (name, value) in OUT_OF_RANGE_VALUES.items():
        df = inject_value(df, name, value, position_in_class == position)
    return inject_duplicates(df, position_in_class.isin(*DUPLICATED_POSITIONS))


def defect_summary(students_df: DataFrame) -> DataFrame:
    """Return one row with a count of each defect type injected by :func:`generate_dirty_records`."""
    range_rules = (
        RangeRule("marks_science", lo=0),
        RangeRule("attendance_pct", hi=100),
    )
    null_count_cols = {
        name: f"missing{i}" for i, name in enumerate(school.RECORD_COLUMNS)
    }
    return tally(
        students_df, QualityChecks(school.RECORD_COLUMNS, range_rules, "city")
    ).selectExpr(
        "row_count",
        f"{null_count_cols['marks_math']} AS missing_math",
        f"{null_count_cols['attendance_pct']} AS missing_attendance",
        "invalid0 AS science_below_zero",
        "invalid1 AS attendance_above_100",
        "row_count - distinct_rows AS duplicate_rows",
        "spellings AS city_spellings",
    )


def build_text_pools(students_df: DataFrame) -> dict[str, list[str]]:
    """Build the ``cities`` and ``notes`` pools from the most frequent values in a real student table."""
    cities, notes = run_concurrently(
        students_df.sparkSession,
        lambda: most_frequent_values(students_df, "city", len(CITIES)),
        lambda: most_frequent_values(students_df, "teacher_notes", len(NOTES)),
    )
    return {"cities": cities, "notes": notes}


def generate(
    spark: SparkSession,
    rows: int,
    output: str,
    seed: int = 42,
    cities: Sequence[str] = CITIES,
    notes: Sequence[str] = NOTES,
) -> Bundle:
    """Generate and write ``student_data`` and its ``defect_summary``."""
    bundle = Bundle(spark, output)
    with bundle.change(from_scratch=True) as draft:
        students_df = draft.replace(
            "student_data", generate_dirty_records(spark, rows, seed, cities, notes)
        )
        draft.replace("defect_summary", defect_summary(students_df))
    return bundle
