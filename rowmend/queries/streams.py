"""Queries that replay the full history through each streaming job and return its output.

The history is replayed in several batches. The job is stopped after each batch and restarted for the
next, so every query also exercises checkpoint recovery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowmend import school
from rowmend.operators.rules import load_range_rules
from rowmend.queries import inputs
from rowmend.scaling.scratch import new_scratch_path
from rowmend.session import ROCKSDB_STATE_STORE_CONF, with_defaults
from rowmend.sources.bundle import Bundle
from rowmend.sources.replay import replay_records, replay_uploads
from rowmend.streaming import monitors, records, uploads
from rowmend.streaming.runner import stream_feed


def _replay_feed(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[..., StreamingQuery],
    *job_args: object
) -> Bundle:
    input_path = new_scratch_path(spark, "inbox")
    output_path = new_scratch_path(spark, "stream")
    feed_df = inputs.feed(spark, sf_dir)
    # The number of state store partitions is fixed when a query first starts, and Spark never coalesces small ones.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, feed_df.rdd.getNumPartitions()
    )
    session = with_defaults(
        spark,
        {
            **ROCKSDB_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )
    for _ in replay_records(feed_df, "received_at", input_path):
        job(stream_feed(session, input_path), *job_args, output_path).awaitTermination()
    return Bundle(spark, output_path)


def stream_workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each school's total, rejected, duplicate and loaded upload counts, and the number of rows ingested."""
    input_path = new_scratch_path(spark, "inbox")
    output_path = new_scratch_path(spark, "stream")
    for _ in replay_uploads(inputs.workbooks(spark, sf_dir), input_path):
        uploads.watch_uploads(spark, input_path, output_path).awaitTermination()
    return uploads.uploads_by_school(Bundle(spark, output_path))


def stream_validation_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate submissions against the rule table and return each one's route (passed or quarantined) and reasons."""
    rules = load_range_rules(
        inputs.feed(spark, sf_dir).select(*school.MEASURE_COLUMNS),
        inputs.rule_table(spark, sf_dir),
    )
    bundle = _replay_feed(spark, sf_dir, records.gate_submissions, rules)
    return (
        bundle.read("passed")
        .union(bundle.read("quarantined"))
        .select("submission_id", "route", "reasons")
    )


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated submitted records with canonical city names."""
    return _replay_feed(
        spark, sf_dir, records.deduplicate_records, inputs.cities(spark, sf_dir)
    ).read("records")


def stream_daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late-arrival, completeness and validity metrics per submission date and measure."""
    return _replay_feed(spark, sf_dir, monitors.monitor_daily_quality).read(
        "daily_quality"
    )


def stream_school_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each school's cumulative scorecard over all of its submissions."""
    return _replay_feed(
        spark, sf_dir, monitors.monitor_scorecards, school.QUALITY_CHECKS, ["school_id"]
    ).read("scorecards")


def stream_kurtosis_breaker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the kurtosis per school and measure, and whether it trips the circuit breaker."""
    return _replay_feed(
        spark, sf_dir, monitors.monitor_kurtosis, school.MEASURE_COLUMNS, ["school_id"]
    ).read("breakers")


def stream_latest_valid_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per student with the latest valid value of each measure."""
    return _replay_feed(spark, sf_dir, records.track_latest_valid_values).read(
        "students"
    )


def stream_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each submission using the imputation values and neighbours fitted on the students table."""
    model_path = new_scratch_path(spark, "learned")
    records.learn_repair(
        inputs.students(spark, sf_dir), inputs.cities(spark, sf_dir), model_path
    )
    bundle = _replay_feed(
        spark,
        sf_dir,
        records.repair_submissions,
        records.load_repair(spark, model_path),
    )
    return bundle.read("repaired").select("submission_id", *school.REQUIRED_COLUMNS)
