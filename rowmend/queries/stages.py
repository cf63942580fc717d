"""Queries for the four pipeline stages (generate, profile, audit, repair) and the tables persisted between them."""

from pyspark.sql import DataFrame, SparkSession

from rowmend.plans import generate, stages
from rowmend.queries import inputs
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle


def generate_dirty_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate synthetic students with injected defects, using the source's row count and most frequent text values."""
    students_df = inputs.students(spark, sf_dir)
    row_count, text_pools = run_concurrently(
        spark, students_df.count, lambda: generate.build_text_pools(students_df)
    )
    return generate.generate(
        spark, row_count, new_scratch_path(spark, "generate"), **text_pools
    ).read("student_data")


def profile_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profile stage and return each column's type, missing count and distinct count."""
    return stages.run_profile_stage(
        inputs.students(spark, sf_dir), new_scratch_path(spark, "profile")
    ).read("profile_summary")


def audit_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the audit stage and return the four quality scores and the overall score."""
    bundle = stages.run_audit_stage(
        inputs.students(spark, sf_dir), new_scratch_path(spark, "audit")
    )
    return bundle.read("scorecard").union(bundle.read("overall_score"))


def clean_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the students table after canonicalising cities, deduplicating, capping and imputing missing values."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return stages.run_clean_stage(
        raw_df, vocabulary, new_scratch_path(spark, "clean")
    ).read("clean_data")


def before_after_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the repair stage and return each quality score before and after repair, with the difference."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return stages.run_repair_stage(
        raw_df, vocabulary, new_scratch_path(spark, "repair")
    ).read("score_comparison")


def staged_run_with_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline through the audit stage, resume without the input, and list the tables each run wrote."""
    vocabulary = inputs.cities(spark, sf_dir)
    output_path = new_scratch_path(spark, "stages")
    stages.run_stages(
        spark,
        inputs.students(spark, sf_dir),
        vocabulary,
        output_path,
        stop_after="audit",
    )
    return stages.summarise_saved_tables(
        spark, stages.run_stages(spark, None, vocabulary, output_path)
    )


def table_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the term results to the same path twice and read them back. The second write overwrites the first."""
    results_df = inputs.results(spark, sf_dir)
    output_path = new_scratch_path(spark, "handoff")
    for _ in range(2):
        Bundle(spark, output_path).save({"term_results": results_df})
    return Bundle(spark, output_path).read("term_results")
