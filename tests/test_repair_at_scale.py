"""Tests for the shuffle volume and per-task load of the repair. All students and notes are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators import knn
from rowmend.operators.duplicates import (
    deduplicate_with_counts,
    deduplicate_flagged,
    flag_duplicate_candidates,
)
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import repair_until_stable
from rowmend.scaling import lookup, nearest
from rowmend.streaming.records import learn_repair, load_repair
from tests.support.compare import assert_rows_equal

STUDENT_SCHEMA = school.RECORD_SCHEMA.simpleString()


@contextmanager
def _capture_stage_metrics(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages that ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_repeated_passes_shuffle_only_duplicate_candidates(spark, table):
    rows = [(i, i % 100 + 0.0, 50.0, 90.0, "Old", f"note {i}") for i in range(5_000)]
    chained_aliases = Vocabulary.of(spark, {"old": "Newer", "newer": "Newest"})
    with _capture_stage_metrics(spark) as stages:
        clean_df, passes = repair_until_stable(
            table(rows + rows[:10], STUDENT_SCHEMA),
            chained_aliases,
            school.REPAIR_SETTINGS,
        )
        assert_rows_equal(
            clean_df,
            [(i, i % 100, 50.0, 90.0, "Newest", f"note {i}") for i in range(5_000)],
        )
    assert passes == 3
    assert (
        len(rows)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.2 * len(rows)
    )


def test_duplicates_created_by_later_passes_are_removed_regardless_of_note_length(
    spark, table
):
    notes = [None, "", "short", "long " * 100, "long " * 100 + "!"]
    versions = [(50.0, 0.0, 100.0, "Newest"), (50.25, -3.0, 140.0, "Old")]
    rows = [
        (student_id, *version, note)
        for student_id in (1, None)
        for version in versions
        for note in notes
    ]
    chained_aliases = Vocabulary.of(spark, {"old": "Newer", "newer": "Newest"})
    clean_df, passes = repair_until_stable(
        table(rows, STUDENT_SCHEMA), chained_aliases, school.REPAIR_SETTINGS
    )
    assert_rows_equal(
        clean_df,
        [
            (student_id, 50, 0.0, 100.0, "Newest", note)
            for student_id in (1, None)
            for note in notes
        ],
    )
    assert passes == 3


def test_repair_converges_when_rows_only_swap_values(spark, table):
    rows = [(1, 50.0, 50.0, 90.0, city, None) for city in ("East", "West")]
    cyclic_aliases = Vocabulary.of(spark, {"east": "West", "west": "East"})
    assert (
        repair_until_stable(
            table(rows, STUDENT_SCHEMA), cyclic_aliases, school.REPAIR_SETTINGS
        )[1]
        == 1
    )


@pytest.mark.parametrize(
    "broadcast_bytes, words, most_marked",
    [(1 << 20, 1, 102), (0, 64, 200), (0, 1, 1_003)],
)
def test_flagging_candidates_misses_no_duplicates(
    table, monkeypatch, broadcast_bytes, words, most_marked
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "SIEVE_WORDS", words)
    edge_cases = [(None, None), (None, float("nan")), (-1, -0.0)]
    df = table([(i % 950, 1.0) for i in range(1_000)] + edge_cases, "k int, x float")
    flagged_df = flag_duplicate_candidates(df, ["k", "x"], "mark")
    assert 102 <= flagged_df.filter("mark").count() <= most_marked
    deduplicated_df = deduplicate_flagged(flagged_df, "mark", None).drop("mark")
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        map(repr, deduplicate_with_counts(df, None).collect())
    )


def test_learn_repair_sorts_a_bounded_number_of_donors_per_task(
    spark, table, vocabulary, monkeypatch, tmp_path
):
    partition_sizes = []
    original_first_per_position = nearest._first_per_position

    def record_partition_sizes(points, search):
        partition_sizes.extend(
            count
            for _, count in points.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_first_per_position(points, search)

    monkeypatch.setattr(nearest, "_first_per_position", record_partition_sizes)
    monkeypatch.setattr(knn, "POINTS_PER_SORT", 2_000, raising=False)
    training_df = table(
        [(i, i % 7 * 10.0, i % 7 + 0.0, 90.0, "Delhi", None) for i in range(3_000)],
        STUDENT_SCHEMA,
    )
    learn_repair(training_df.coalesce(1), vocabulary, str(tmp_path / "learned"))
    # Each complete record is a donor in six nearest-neighbour searches.
    assert sum(partition_sizes) == 6 * 3_000 and max(partition_sizes) <= 2_000
    incoming_df = table([(9_000, None, 3.0, 90.0, "delhi", None)], STUDENT_SCHEMA)
    assert_rows_equal(
        load_repair(spark, str(tmp_path / "learned")).apply(incoming_df),
        [(9_000, 30, 3.0, 90.0, "Delhi", None)],
    )
