"""Streaming jobs that validate, deduplicate, merge or repair records.

Each job takes a stream of submissions and an output location, and returns the started query.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmend import school
from rowmend.functions.columns import nan_to_null
from rowmend.functions.keys import fingerprint
from rowmend.operators.gate import ROUTES, route_rows
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import FittedRepair, Repair, flag_merge_candidates
from rowmend.operators.rules import RangeRule
from rowmend.scaling.scratch import checkpoint
from rowmend.sources.bundle import Bundle, Draft
from rowmend.streaming.runner import deduplicate_stream, start


def gate_submissions(
    submissions: DataFrame,
    rules: Sequence[RangeRule],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid submissions to ``passed`` and invalid ones, with their failure reasons, to ``quarantined``."""

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        draft.append_split(batch, F.col("route"), ROUTES)

    return start(
        route_rows(submissions, ("student_id", *school.REQUIRED_COLUMNS), rules),
        output,
        write_batch,
        "append",
        every,
    )


def deduplicate_records(
    submissions: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Canonicalize the city and append each distinct record to ``records`` once, however late its duplicates arrive.

    The state store holds only a 32-byte digest per record, not the record itself.
    """
    records = vocabulary.canonicalize(
        nan_to_null(submissions.select(*school.RECORD_COLUMNS)), "city"
    )
    records = records.withColumn("digest", fingerprint(records, school.RECORD_COLUMNS))
    new_digests = deduplicate_stream(records, ["digest"]).withColumn(
        "is_new", F.lit(True)
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        # Collapse a record's duplicates and its is_new flag into one row. Partial aggregation merges
        # the duplicates before the shuffle.
        merged = batch.groupBy("digest").agg(
            *[F.max(name).alias(name) for name in (*school.RECORD_COLUMNS, "is_new")]
        )
        draft.append("records", merged.filter("is_new").select(*school.RECORD_COLUMNS))

    return start(
        records.unionByName(new_digests, allowMissingColumns=True),
        output,
        write_batch,
        "update",
        every,
    )


def track_latest_valid_values(
    submissions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each student's latest valid value for every measure into ``students``.

    A missing or out-of-range value never overwrites a valid one, and an out-of-order submission only
    fills in nulls. Submissions without a student ID are appended to ``quarantine``.
    """
    latest_values = [
        F.max_by(
            rule.value,
            F.when(F.isnotnull(rule.valid_value), school.submission_order_key()),
        ).alias(rule.column)
        for rule in school.RANGE_RULES
    ]
    with_id = submissions.filter("student_id IS NOT NULL")
    students = with_id.groupBy("student_id").agg(
        *latest_values, F.count("*").alias("submission_count")
    )
    # Route both outputs through one query so that they are committed atomically.
    missing_id = submissions.filter("student_id IS NULL").select(
        F.struct("*").alias("submission")
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch = checkpoint(batch)
        draft.upsert(
            "students",
            batch.filter("submission IS NULL").drop("submission"),
            ["student_id"],
        )
        draft.append(
            "quarantine", batch.filter("submission IS NOT NULL").select("submission.*")
        )

    return start(
        students.unionByName(missing_id, allowMissingColumns=True),
        output,
        write_batch,
        "update",
        every,
    )


def learn_repair(training_df: DataFrame, vocabulary: Vocabulary, path: str) -> Bundle:
    """Fit a repair model and save the vocabulary, fill values and donors used by :func:`repair_submissions`."""
    repair = Repair(
        flag_merge_candidates(
            school.conform_to_schema(training_df), school.REPAIR_SETTINGS
        ),
        vocabulary,
        school.REPAIR_SETTINGS,
    )
    return Bundle(training_df.sparkSession, path).save(repair.learned())


def load_repair(spark: SparkSession, path: str) -> FittedRepair:
    """Load the repair model saved by :func:`learn_repair`."""
    bundle = Bundle(spark, path)
    if "donor_points" not in bundle:
        raise FileNotFoundError(f"no repair has been learned at {path}")
    return FittedRepair(
        {name: bundle.read(name) for name in bundle.names}, school.REPAIR_SETTINGS
    )


def repair_submissions(
    submissions: DataFrame, repair: FittedRepair, output: str, every: str | None = None
) -> StreamingQuery:
    """Repair each submission and append it to ``repaired``, leaving its IDs and notes unchanged."""
    return start(
        submissions,
        output,
        lambda batch, draft: draft.append("repaired", repair.apply(batch)),
        "append",
        every,
    )
