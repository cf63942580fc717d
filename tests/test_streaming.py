"""Streaming jobs match the batch results despite out-of-order records and failures around the publish step."""

import shutil

import pytest

from rowmend import school
from rowmend.queries import catalogue, inputs, streams, streams_sql
from rowmend.session import with_defaults
from rowmend.sources.bundle import Bundle
from rowmend.sources.files import Folder
from rowmend.streaming import monitors, records, uploads
from rowmend.streaming.runner import stream_feed
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.limits import failing_to_publish
from tests.support.spreadsheets import workbook


def _run_with_injected_failures(run, monkeypatch) -> None:
    """Deliver three input parts out of order, failing once before and once just after publishing."""
    original_publish = Folder.publish_text

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise InterruptedError("died after publishing")

    with failing_to_publish():
        run(2)
    run()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="died after publishing"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        run(0)
    run(1)


@pytest.mark.parametrize(
    "name", [name for name in catalogue() if hasattr(streams_sql, name.upper())]
)
def test_rows_are_processed_exactly_once_across_failures(
    spark, awkward, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def replay_with_failures(_, __, job, *job_args) -> Bundle:
        def run(part: int | None = None) -> None:
            if part is not None:
                shutil.copy(
                    awkward / "student_feed.parquet" / f"part{part}.parquet", input_dir
                )
            job(
                stream_feed(spark, str(input_dir)), *job_args, output_dir
            ).awaitTermination()

        _run_with_injected_failures(run, monkeypatch)
        return Bundle(spark, output_dir)

    monkeypatch.setattr(streams, "_replay_feed", replay_with_failures)
    with connect_duckdb(awkward) as connection:
        assert_rows_equal(
            catalogue()[name](spark, str(awkward)),
            connection.sql(getattr(streams_sql, name.upper())).fetchall(),
        )


def test_uploads_are_processed_exactly_once_across_failures(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    workbooks = [
        workbook({"Sheet1": [list(school.RECORD_COLUMNS), [student_id]]})
        for student_id in range(3)
    ]
    files_by_part = {
        2: {"a": workbooks[0], "b": workbooks[0], "c": b"junk"},
        0: {"d": workbooks[1], "e": b"junk"},
        1: {"f": workbooks[1], "_g": workbooks[2], "h": b""},
    }

    def run(part: int | None = None) -> None:
        for name, content in files_by_part.get(part, {}).items():
            (input_dir / name).write_bytes(content)
        uploads.watch_uploads(spark, str(input_dir), output_dir).awaitTermination()

    _run_with_injected_failures(run, monkeypatch)
    bundle = Bundle(spark, output_dir)
    outcomes = {
        "loaded": ["a", "d", "_g"],
        "repeated": ["b", "f"],
        "rejected": ["c", "e", "h"],
    }
    assert_rows_equal(
        bundle.read("uploads").select("file", "outcome"),
        [(name, outcome) for outcome in outcomes for name in outcomes[outcome]],
    )
    assert_rows_equal(bundle.read("rows").select("student_id"), zip(range(3)))


def test_running_watcher_picks_up_files_ignored_by_stream_source(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "SWEEP_SECONDS", 0)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = uploads.watch_uploads(
        spark, str(input_dir), str(tmp_path / "output"), every="100 milliseconds"
    )
    try:
        for name in ("_a", "b", "c"):
            (tmp_path / name).write_bytes(b"junk")
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        Bundle(spark, tmp_path / "output").read("quarantined_files").select("file"),
        zip(["_a", "b", "c"]),
    )


def test_deduplication_state_stores_digest_instead_of_record(
    spark, awkward, vocabulary, tmp_path
):
    feed_df = stream_feed(spark, str(awkward / "student_feed.parquet"))
    records.deduplicate_records(feed_df, vocabulary, str(tmp_path)).awaitTermination()
    state_df = spark.read.format("statestore").load(str(tmp_path / "_checkpoint"))
    assert "string" not in state_df.schema.simpleString()
    assert_rows_equal(state_df.selectExpr("length(key.digest)").distinct(), [(32,)])


def test_running_job_publishes_each_micro_batch(spark, awkward, tmp_path):
    feed_df = stream_feed(
        spark, str(awkward / "student_feed.parquet"), files_per_batch=1
    )
    query = monitors.monitor_daily_quality(
        feed_df, str(tmp_path), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    bundle = Bundle(spark, tmp_path)
    assert bundle.version == 3
    with connect_duckdb(awkward) as connection:
        assert_rows_equal(
            bundle.read("daily_quality"),
            connection.sql(streams_sql.STREAM_DAILY_QUALITY).fetchall(),
        )


def test_submissions_with_null_student_id_are_quarantined_unchanged(
    spark, awkward, tmp_path
):
    feed_df = stream_feed(spark, str(awkward / "student_feed.parquet"))
    records.track_latest_valid_values(feed_df, str(tmp_path)).awaitTermination()
    null_id_df = inputs.feed(spark, str(awkward)).filter("student_id IS NULL")
    assert_rows_equal(Bundle(spark, tmp_path).read("quarantine"), null_id_df)


def test_resuming_output_without_its_checkpoint_fails(spark, hollow, tmp_path):
    feed_df = stream_feed(spark, str(hollow / "student_feed.parquet"))
    records.gate_submissions(
        feed_df, school.RANGE_RULES, str(tmp_path / "old")
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "old", tmp_path / "new", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(Exception, match="written from another checkpoint"):
        records.gate_submissions(
            feed_df, school.RANGE_RULES, str(tmp_path / "new")
        ).awaitTermination()


def test_job_defaults_do_not_override_or_mutate_caller_config(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "3")
    job_session = with_defaults(
        caller_session,
        {"spark.sql.shuffle.partitions": "9", "spark.sql.files.maxRecordsPerFile": "7"},
    )
    assert job_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert job_session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert caller_session.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
