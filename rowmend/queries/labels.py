"""Queries for label consistency and vocabulary-based canonicalization of city names."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.operators import labels
from rowmend.operators.unmapped import find_unmapped_labels
from rowmend.plans.publish import propose_cities
from rowmend.queries import inputs
from rowmend.scaling.parallel import union_table_reports
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.tables import read_tables


def consistency_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text column by how many distinct values differ only in case or surrounding whitespace."""
    return union_table_reports(
        read_tables(spark, sf_dir, "students", "term_results"),
        labels.consistency_by_column,
    )


def consistency_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each raw city value to its normalised form, with a sort position that keeps variants adjacent."""
    return labels.consistency_map(inputs.students(spark, sf_dir), "city")


def canonicalize_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's raw and canonical city, falling back to the normalised value if it is unmapped."""
    raw_cities_df = inputs.students(spark, sf_dir).selectExpr(
        "student_id", "city AS raw_city", "city"
    )
    return inputs.cities(spark, sf_dir).canonicalize(
        raw_cities_df, "city", listed_as="in_vocabulary"
    )


def unmapped_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List unmapped city spellings with their row counts and closest match, for vocabulary maintainers."""
    unmapped_df = find_unmapped_labels(
        inputs.students(spark, sf_dir), "city", inputs.cities(spark, sf_dir)
    )
    return unmapped_df.withColumnRenamed("suggestion", "suggested_city")


def learn_city_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose aliases for typos, codes, other scripts and former names in all records; report the rest as unresolved."""
    students_df, feed_df = (
        read(spark, sf_dir).select("student_id", "city")
        for read in (inputs.students, inputs.feed)
    )
    bundle = propose_cities(
        students_df.union(feed_df),
        inputs.cities(spark, sf_dir),
        new_scratch_path(spark, "vocabulary"),
    )
    return bundle.read("proposals").union(bundle.read("unresolved"))
