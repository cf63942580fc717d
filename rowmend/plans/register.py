"""Incremental updates to a persisted register from batches of submissions.

Each job is atomic (it publishes one new version or nothing) and idempotent (replaying a batch changes nothing).
The tables that a batch is joined against are bucketed, so only the batch is shuffled, regardless of size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend import school
from rowmend.functions.columns import nan_to_null
from rowmend.functions.keys import fingerprint
from rowmend.operators.duplicates import drop_duplicates
from rowmend.operators.labels import Vocabulary
from rowmend.operators.resolve import resolve_records, rival_values
from rowmend.operators.validity import cap_values
from rowmend.scaling.scratch import stage
from rowmend.sources.bundle import Bundle, Draft


def resolve_students(
    raw_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Canonicalize cities and cap values, then write one row per id to ``students``, conflicts to ``rival_values``."""
    records_df = cap_values(
        vocabulary.canonicalize(school.conform_to_schema(raw_df), "city"),
        school.REPAIR_SETTINGS.caps,
    )
    bundle = Bundle(raw_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        resolved_df = draft.replace(
            "students", resolve_records(records_df, "student_id")
        )
        draft.replace(
            "rival_values", rival_values(records_df, "student_id", resolved_df)
        )
    return bundle


def start_register(students_df: DataFrame, location: str) -> Bundle:
    """Initialize the ``register`` table with deduplicated records, for :func:`upsert_submissions` to update."""
    register_df = drop_duplicates(school.conform_to_schema(students_df)).selectExpr(
        "*",
        "'kept' AS outcome",
        "CAST(NULL AS TIMESTAMP_NTZ) AS submitted_at",
        "bigint(NULL) AS submission_id",
    )
    bundle = Bundle(students_df.sparkSession, location)
    with bundle.change(from_scratch=True) as draft:
        draft.replace_bucketed("register", register_df, "student_id")
    return bundle


def _get_newer_submissions(batch_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each student's latest submission in the register's schema, if it is newer than any stored one."""
    latest_df = batch_df.groupBy("student_id").agg(
        F.max_by(F.struct("*"), school.submission_order_key()).alias("latest")
    )
    existing_df = bundle.history_of("register", batch_df.select("student_id"))
    current_state_df = existing_df.groupBy("student_id").agg(
        F.max(school.submission_order_key()).alias("held"),
        F.expr("bool_or(outcome <> 'inserted') AS was_registered"),
    )
    candidates_df = latest_df.join(
        current_state_df.hint("merge"), "student_id", "left"
    ).select("latest.*", "held", "was_registered")
    newer_df = candidates_df.filter(
        F.isnull("held") | (school.submission_order_key() > F.col("held"))
    )
    return newer_df.withColumn(
        "outcome", F.expr("if(was_registered, 'updated', 'inserted')")
    ).select(existing_df.columns)


def upsert_submissions(batch_df: DataFrame, location: str) -> Bundle:
    """Upsert each student's latest submission into the register, replacing their existing rows.

    Each row stores its source submission, so batches can arrive out of order.
    Submissions with a null student id go to ``quarantine``.
    """
    bundle = Bundle(batch_df.sparkSession, location)
    batch_df = nan_to_null(school.conform_to_schema(batch_df, school.FEED_SCHEMA))
    changes_df = _get_newer_submissions(
        batch_df.filter("student_id IS NOT NULL"), bundle
    )
    with bundle.change() as draft:
        draft.upsert("register", changes_df, ["student_id"])
        draft.upsert(
            "quarantine", batch_df.filter("student_id IS NULL"), ["submission_id"]
        )
    return bundle


def start_records(
    students_df: DataFrame, vocabulary: Vocabulary, location: str
) -> Bundle:
    """Canonicalize cities, deduplicate, and initialize the ``records`` table for :func:`append_new_records`."""
    records_df = drop_duplicates(
        vocabulary.canonicalize(school.conform_to_schema(students_df), "city")
    )
    bundle = Bundle(students_df.sparkSession, location)
    with bundle.change(from_scratch=True) as draft:
        _save_records_and_digests(
            draft, records_df.selectExpr("bigint(NULL) AS submission_id", "*")
        )
    return bundle


def _with_digest(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(
        "digest", fingerprint(records_df, school.RECORD_COLUMNS)
    )


def _save_records_and_digests(draft: Draft, records_df: DataFrame) -> DataFrame:
    """Append new records and their ``digests``. Later batches are deduplicated against the digests only."""
    appended_df = draft.append("records", records_df)
    draft.remember("digests", _with_digest(appended_df).select("digest"), "digest")
    return appended_df


def append_new_records(
    batch_df: DataFrame, vocabulary: Vocabulary, location: str
) -> DataFrame:
    """Append and return the submitted records that are not already stored, comparing on canonical city.

    Each record keeps the first ``submission_id`` it appeared with.
    """
    bundle = Bundle(batch_df.sparkSession, location)
    batch_df = school.conform_to_schema(batch_df, school.FEED_SCHEMA).select(
        "submission_id", *school.RECORD_COLUMNS
    )
    candidates_df = stage(
        _with_digest(
            drop_duplicates(vocabulary.canonicalize(batch_df, "city"), "submission_id")
        )
    )
    existing_digests = bundle.history_of("digests", candidates_df.select("digest"))
    # Both sides are deduplicated, so the join key is not skewed.
    new_records_df = candidates_df.join(
        existing_digests.hint("merge"), "digest", "left_anti"
    ).drop("digest")
    with bundle.change() as draft:
        return _save_records_and_digests(draft, new_records_df)
