"""Readers that load the queries' input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators.labels import Vocabulary
from rowmend.scaling.parallel import repartition_if_small
from rowmend.sources.tables import read_table

SCORE_COLUMNS = ("score_math", "score_science", "score_reading", "score_writing")


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the students table, which should have one record per student but may contain duplicates."""
    return school.conform_to_schema(read_table(spark, data_dir, "students"))


def students_with_hashed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the students table with SHA-256 hashed notes, for reports that compare notes but don't output them."""
    return students(spark, data_dir).withColumn(
        "teacher_notes", F.unhex(F.sha2("teacher_notes", 256))
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of school submissions, including corrections, duplicates and late-arriving records."""
    return school.conform_to_schema(
        read_table(spark, data_dir, "student_feed"), school.FEED_SCHEMA
    )


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the term results, a wide table of mixed types with the surrogate key ``result_id``."""
    return read_table(spark, data_dir, "term_results")


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded class lists, one xlsx file per row. Repartition if small, as parsing costs far more than a shuffle."""
    return repartition_if_small(read_table(spark, data_dir, "workbooks"))


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the range rules, which are keyed by column name and apply to any table."""
    return read_table(spark, data_dir, "range_rules")


def cities(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the controlled vocabulary of city names."""
    return Vocabulary(read_table(spark, data_dir, "city_aliases"))
