"""Tests for batch job outputs, idempotency, failure recovery and handling of out-of-order input."""

import pytest
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators import (
    duplicates,
    knn,
    labels,
    profile,
    scorecard,
    statistics,
    validity,
)
from rowmend.plans import incremental, publish, register, stages
from rowmend.queries import duplicates_sql, inputs, scoring_sql, shared_sql
from rowmend.scaling.scratch import stage
from rowmend.sources.bundle import Bundle
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.limits import failing_to_publish
from tests.support.work import measured_work


@pytest.fixture(scope="module")
def students(spark, awkward):
    return inputs.students(spark, str(awkward))


@pytest.fixture(scope="module")
def feed(spark, awkward):
    return inputs.feed(spark, str(awkward))


@pytest.fixture(scope="module")
def sql(awkward):
    with connect_duckdb(awkward) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_profile_and_audit_stages_pass_raw_data_through_unchanged(students, tmp_path):
    profiled = stages.run_profile_stage(students, tmp_path / "profile")
    audited = stages.run_audit_stage(profiled.read("raw_data"), tmp_path / "audit")
    assert_rows_equal(audited.read("raw_data"), students)
    assert {"numeric_summary", "text_values", "kurtosis_gate", "schema_info"} < set(
        profiled.names
    )
    assert {"offending_cells", "duplicate_rows", "uniqueness_summary"} < set(
        audited.names
    )
    assert [
        audited.read(name).count() for name in ("scorecard", "validity_detail")
    ] == [4, 3]


def test_shared_scans_match_standalone_operators(students, tmp_path):
    profiled = stages.run_profile_stage(students, tmp_path / "profile")
    audited = stages.run_audit_stage(students, tmp_path / "audit")
    assert_rows_equal(profiled.read("schema_info"), profile.schema_info(students))
    assert_rows_equal(profiled.read("numeric_summary"), statistics.describe(students))
    assert_rows_equal(
        profiled.read("kurtosis_gate"),
        statistics.kurtosis_gate(students, ["attendance_pct"]),
    )
    assert_rows_equal(
        audited.read("duplicate_rows"), duplicates.duplicate_rows(students)
    )
    assert_rows_equal(
        audited.read("uniqueness_summary"),
        duplicates.uniqueness_summary(students, ["student_id"]),
    )
    assert_rows_equal(
        audited.read("validity_detail"),
        validity.validity_detail(students, school.RANGE_RULES),
    )
    assert_rows_equal(
        audited.read("completeness"), scorecard.completeness_by_column(students)
    )


def test_profile_stage_reads_numeric_columns_in_one_scan(
    spark, table, vocabulary, tmp_path
):
    raw_df = stage(
        table(
            [(i, 50.0, 60.0, 90.0, "Delhi", None) for i in range(1_000)],
            school.RECORD_SCHEMA,
        )
    )
    with measured_work(spark) as metrics:
        stages.run_stages(spark, raw_df, vocabulary, tmp_path, stop_after="profile")
    assert metrics["rows_read"] == 3 * 1_000


@pytest.mark.parametrize("copies", [0, 2])
def test_counting_nulls_during_write_gives_same_profile(table, copies):
    # Synthetic test data: ids that collide as doubles, signed zeros, NaN, empty and long strings, and an all-null row.
    rows = [
        (2**53, 0.0, float("nan"), None, "", "long " * 100),
        (2**53 + 1, -0.0, 1.0, None, "Delhi", "long " * 100 + "!"),
        (1, 1.0, float("inf"), None, "delhi", "Delhi"),
        (None,) * 6,
    ]
    raw_df = table(rows * copies, school.RECORD_SCHEMA)
    profile_df = profile.profile(raw_df, save=stage)
    assert_rows_equal(profile_df, profile.profile(raw_df))
    counts = zip(raw_df.columns, (1, 1, 2, 4, 1, 1), (3, 2, 2, 0, 3, 3))
    expected = [
        (column, null_count * copies, distinct_count if copies else 0)
        for column, null_count, distinct_count in counts
    ]
    assert_rows_equal(
        profile_df.select("column_name", "missing_count", "unique_values"), expected
    )


def test_resume_reruns_only_failed_stage(spark, students, vocabulary, tmp_path):
    with pytest.raises(FileNotFoundError, match="stage profile has not finished"):
        stages.run_stages(spark, None, vocabulary, tmp_path)
    stages.run_stages(spark, students, vocabulary, tmp_path, stop_after="profile")
    profile_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "profile").rglob("*")
    }
    with failing_to_publish():
        stages.run_stages(spark, None, vocabulary, tmp_path)
    assert Bundle(spark, tmp_path / "audit").names == []

    resumed = stages.run_stages(spark, None, vocabulary, tmp_path, stop_after="audit")
    assert profile_mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "profile").rglob("*")
    }
    assert_rows_equal(resumed["audit"].read("raw_data"), students)

    stages.run_stages(
        spark,
        students.limit(3),
        vocabulary,
        tmp_path,
        stop_after="profile",
        resume=False,
    )
    refreshed_audit = stages.run_stages(
        spark, None, vocabulary, tmp_path, stop_after="audit"
    )["audit"]
    assert refreshed_audit.read("raw_data").count() == 3


# Synthetic test data: a duplicate id, a duplicate row, an all-null row, NaN, empty strings and an all-null column.
EDGE_CASE_STUDENTS = [
    (1, 50.0, 60.0, None, "delhi ", "Fine."),
    (1, 50.0, 60.0, None, "delhi ", "Fine."),
    (1, float("nan"), -4.0, None, "Delhi", ""),
    (2, 170.0, None, None, "", None),
    (None, None, None, None, None, None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_STUDENTS, []], ids=["odd", "empty"])
def test_resumed_run_matches_standalone_operators(
    spark, table, vocabulary, tmp_path, rows
):
    raw_df = table(rows, school.RECORD_SCHEMA)
    stages.run_stages(spark, raw_df, vocabulary, tmp_path, stop_after="audit")
    saved = stages.run_stages(spark, None, vocabulary, tmp_path)
    clean_df = saved["repair"].read("clean_data")
    before_df, after_df = (
        scorecard.unpivot_scorecard(scorecard.scorecard(df, school.QUALITY_CHECKS))
        for df in (raw_df, clean_df)
    )
    assert_rows_equal(
        saved["repair"].read("score_comparison"), scorecard.compare(before_df, after_df)
    )
    assert_rows_equal(
        saved["audit"].read("consistency_map"), labels.consistency_map(raw_df, "city")
    )
    null_counts = [
        (entry["column_name"], entry["missing_after"])
        for entry in saved["repair"].notes["repair_summary"]
    ]
    assert_rows_equal(profile.missing_counts(clean_df).drop("missing_pct"), null_counts)
    expected_summary = [
        (
            stage_name,
            table_name,
            len(bundle.read(table_name).collect()),
            2 if stage_name == "repair" else 1,
        )
        for stage_name, bundle in saved.items()
        for table_name in bundle.names
    ]
    assert_rows_equal(stages.summarise_saved_tables(spark, saved), expected_summary)


def test_run_reuses_saved_results_instead_of_rescanning(
    spark, students, vocabulary, tmp_path, monkeypatch
):
    row_count, scored_dfs = students.count(), []
    stages.run_stages(spark, students, vocabulary, tmp_path, stop_after="profile")
    with measured_work(spark) as audit_metrics:
        stages.run_stages(spark, None, vocabulary, tmp_path, stop_after="audit")
    assert audit_metrics["rows_read"] == 2 * row_count

    monkeypatch.setattr(
        stages,
        "scorecard",
        lambda df, checks: scored_dfs.append(df) or scorecard.scorecard(df, checks),
    )
    saved = stages.run_stages(spark, None, vocabulary, tmp_path)
    assert ["/clean_data/" in df.inputFiles()[0] for df in scored_dfs] == [True]

    with measured_work(spark) as summary_metrics:
        stages.summarise_saved_tables(spark, saved).collect()
    assert summary_metrics["rows_read"] < row_count


def test_knn_finds_rows_to_impute_in_one_scan(spark, tmp_path):
    marks_df = spark.range(200).selectExpr(
        "id", "if(id % 10 = 0, NULL, id / 2) AS a", "id / 3 AS b"
    )
    saved_df = Bundle(spark, tmp_path).save({"marks": marks_df}).read("marks")
    with measured_work(spark) as metrics:
        knn.build_knn_imputers(
            saved_df, knn.KnnSettings(["a", "b"], ["a"], tie_break="id")
        )
    # The other two scans sample and index the donor rows.
    assert metrics["rows_read"] == 3 * 200


def test_upserts_are_idempotent_and_order_independent(
    spark, students, feed, sql, tmp_path
):
    initial_df = register.start_register(students, tmp_path).read("register")
    batches = [
        feed.filter(F.pmod("submission_id", F.lit(3)) == batch_index)
        for batch_index in range(3)
    ]
    with failing_to_publish():
        register.upsert_submissions(batches[0], tmp_path)
    assert_rows_equal(Bundle(spark, tmp_path).read("register"), initial_df)
    for batch_index in (2, 0, 1, 2):
        saved = register.upsert_submissions(batches[batch_index], tmp_path)
    merged_df = saved.read("register").select(*school.RECORD_COLUMNS, "outcome")
    assert_rows_equal(merged_df, sql(duplicates_sql.MERGE_FEED_INTO_STUDENTS))
    assert_rows_equal(
        saved.read("quarantine"),
        sql(f"FROM {shared_sql.FEED} WHERE student_id IS NULL"),
    )


def test_append_new_records_is_idempotent(spark, students, feed, vocabulary, tmp_path):
    initial_count = (
        register.start_records(students, vocabulary, tmp_path).read("records").count()
    )
    appended_count = register.append_new_records(feed, vocabulary, tmp_path).count()
    assert (
        appended_count > 0
        and register.append_new_records(feed, vocabulary, tmp_path).count() == 0
    )
    assert (
        Bundle(spark, tmp_path).read("records").count()
        == initial_count + appended_count
    )


def test_score_history_is_correct_after_reruns_and_failures(feed, sql, tmp_path):
    def score_days(condition: str) -> Bundle:
        daily_df = school.with_batch_day(feed).filter(condition)
        return incremental.score_new_days(
            daily_df, school.QUALITY_CHECKS, "batch_day", tmp_path
        )

    first_run = score_days("batch_day <= '2025-01-30'")
    assert score_days("batch_day = '2025-01-30'").version == first_run.version
    with failing_to_publish():
        score_days("batch_day = '2025-01-31'")
    assert_rows_equal(
        score_days("batch_day >= '2025-01-30'").read("history"),
        sql(scoring_sql.INCREMENTAL_SCORECARD),
    )


def test_incremental_scoring_rejects_backfill_of_skipped_day(feed, tmp_path):
    daily_df = school.with_batch_day(feed)
    incremental.score_new_days(
        daily_df.filter("batch_day = '2025-01-31'"),
        school.QUALITY_CHECKS,
        "batch_day",
        tmp_path,
    )
    with pytest.raises(ValueError, match="2025-01-29 comes before 2025-01-31"):
        incremental.score_new_days(
            daily_df, school.QUALITY_CHECKS, "batch_day", tmp_path
        )


def test_validation_writes_passed_and_quarantined_rows_to_separate_tables(
    students, tmp_path
):
    saved = publish.validate_register(students, tmp_path)
    assert_rows_equal(
        saved.read("passed").selectExpr("reasons = ''").distinct(), [(True,)]
    )
    assert_rows_equal(
        saved.read("quarantined").selectExpr("reasons = ''").distinct(), [(False,)]
    )


def test_daily_imputation_leaves_nulls_only_on_days_without_values(feed, tmp_path):
    imputed_df = publish.impute_daily_batches(feed, tmp_path).read("filled_feed")
    assert imputed_df.columns == feed.columns and imputed_df.count() == feed.count()
    assert_rows_equal(
        imputed_df.filter("marks_math + marks_science + attendance_pct IS NULL").select(
            "submission_id"
        ),
        [(9000,)],
    )
