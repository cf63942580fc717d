"""Queries for duplicate rows and ids, and for merging the feed into the register without adding duplicates."""

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.operators import duplicates
from rowmend.plans import register
from rowmend.queries import inputs
from rowmend.scaling.ordering import add_row_numbers
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle
from rowmend.sources.replay import day_range_filters


def uniqueness_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the register's duplicate row count, duplicate student id count and uniqueness score."""
    return duplicates.uniqueness_summary(inputs.students(spark, sf_dir), ["student_id"])


def duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every copy of each register row that occurs more than once."""
    return duplicates.duplicate_rows(inputs.students(spark, sf_dir))


def duplicate_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each submission that repeats the record or the student id of an earlier submission."""
    key_cols_by_alias = {
        "first_submission_id": school.RECORD_COLUMNS,
        "first_of_student": ["student_id"],
    }
    return duplicates.min_ids_per_group(
        inputs.feed(spark, sf_dir), "submission_id", key_cols_by_alias
    ).selectExpr(
        "submission_id",
        "first_submission_id",
        "first_submission_id < submission_id AS repeats_record",
        "first_of_student < submission_id AS repeats_student",
    )


def conflicting_student_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return student ids with conflicting rows, which exact deduplication cannot resolve."""
    return duplicates.find_conflicting_keys(
        inputs.students(spark, sf_dir), ["student_id"]
    )


def hidden_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicates that exact matching misses because the city is spelled differently."""
    return duplicates.hidden_duplicates(
        inputs.students(spark, sf_dir), "city", inputs.cities(spark, sf_dir)
    )


def dedup_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts before and after deduplication, and the number of duplicates found by canonicalizing cities."""
    return duplicates.dedup_audit(
        inputs.students(spark, sf_dir), "city", inputs.cities(spark, sf_dir)
    )


def keep_first_of_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the term results ignoring ``result_id``, save them, and return the retained ids with row numbers."""
    deduplicated_df = duplicates.deduplicate_with_counts(
        inputs.results(spark, sf_dir), "result_id"
    )
    saved_df = (
        Bundle(spark, new_scratch_path(spark, "kept"))
        .save({"term_results": deduplicated_df})
        .read("term_results")
    )
    ids_df = saved_df.select("result_id", "student_id", "copies")
    return add_row_numbers(ids_df, ["result_id"], "row_position").drop("group_total")


def resolve_student_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one merged record per student id. Conflicting values are saved for review."""
    students_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return register.resolve_students(
        students_df, vocabulary, new_scratch_path(spark, "resolved")
    ).read("students")


def merge_feed_into_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into a saved copy of the register in two batches, and return the result."""
    feed_df = inputs.feed(spark, sf_dir)
    location = new_scratch_path(spark, "register")
    bundle = register.start_register(inputs.students(spark, sf_dir), location)
    for batch_filter in day_range_filters(feed_df, "received_at", periods=2):
        bundle = register.upsert_submissions(feed_df.filter(batch_filter), location)
    return bundle.read("register").select(*school.RECORD_COLUMNS, "outcome")


def append_unseen_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's new records to a saved copy of the register, and return the appended records."""
    vocabulary = inputs.cities(spark, sf_dir)
    location = new_scratch_path(spark, "records")
    register.start_records(inputs.students(spark, sf_dir), vocabulary, location)
    return register.append_new_records(inputs.feed(spark, sf_dir), vocabulary, location)
