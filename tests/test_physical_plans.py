"""Physical plan checks for properties that query results alone cannot verify."""

import re
from collections.abc import Iterator
from functools import partial

import pytest

from rowmend import school
from rowmend.operators.duplicates import duplicate_rows
from rowmend.operators.gate import route_rows_and_copies
from rowmend.operators.profile import profile
from rowmend.operators.repair import Repair
from rowmend.operators.validity import offending_cells
from rowmend.plans import ingest
from rowmend.queries import (
    defects,
    duplicates,
    estimates,
    filling,
    inputs,
    labels,
    profiling,
    ranges,
    repair,
    scoring,
    streams,
)
from rowmend.scaling import lookup
from rowmend.sources.bundle import Bundle
from rowmend.sources.replay import day_range_filters
from tests.support.compare import physical_plan


def _count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        ranges.range_flags,
        ranges.cap_to_rules,
        defects.inject_nulls,
        defects.inject_duplicates,
        labels.canonicalize_cities,
        filling.impute_median,
        filling.impute_knn,
    ],
)
def test_row_wise_queries_scan_once_without_shuffle_or_python_udf(spark, small, query):
    plan = physical_plan(query(spark, str(small)))
    assert (
        _count_plan_nodes(plan, "Scan parquet"),
        _count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)
    assert not re.search("EvalPython|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        scoring.scorecard_by_city,
        defects.defect_summary,
        duplicates.uniqueness_summary,
        duplicates.dedup_audit,
        profiling.schema_info,
    ],
)
def test_summaries_scan_once_without_expand_window_or_cross_join(spark, small, query):
    plan = physical_plan(query(spark, str(small)))
    assert _count_plan_nodes(plan, "Scan parquet") == 1
    assert not re.search("Expand|Window|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        ranges.range_flags,
        labels.canonicalize_cities,
        estimates.sampled_quality_estimate,
        repair.imputation_audit,
    ],
)
def test_unused_free_text_column_is_pruned(spark, small, query):
    assert not re.search(
        "ReadSchema.*teacher_notes", physical_plan(query(spark, str(small)))
    )


def test_range_rules_are_pushed_down(spark, small):
    plan = physical_plan(
        offending_cells(
            inputs.students(spark, str(small)), school.RANGE_RULES, "student_id"
        )
    )
    assert re.search(r"PushedFilters.*GreaterThan\(attendance_pct,100", plan)


@pytest.mark.parametrize(
    "operator",
    [
        duplicate_rows,
        partial(route_rows_and_copies, required=[], rules=school.RANGE_RULES),
    ],
)
def test_listing_duplicates_shuffles_the_table_once(spark, awkward, operator):
    result_df = operator(inputs.students(spark, str(awkward)))
    result_df.collect()
    final_plan = physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_distinct_counts_avoid_sort_and_expand(spark, small):
    assert not re.search(
        "Sort|Expand", physical_plan(profile(inputs.results(spark, str(small))))
    )


@pytest.fixture
def nothing_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


def test_large_imputation_lookups_split_the_input_only_once(
    spark, small, vocabulary, nothing_broadcast
):
    class_lists = ingest.parse_class_lists(inputs.workbooks(spark, str(small)))
    workbook_plan = physical_plan(
        Repair(class_lists, vocabulary, school.WORKBOOK_REPAIR_SETTINGS).clean
    )
    school_plan = physical_plan(filling.impute_by_school(spark, str(small)))
    assert (
        _count_plan_nodes(workbook_plan, "Scan parquet"),
        _count_plan_nodes(workbook_plan, "SortMergeJoin"),
    ) == (2, 3)
    assert (
        _count_plan_nodes(school_plan, "Scan parquet"),
        _count_plan_nodes(school_plan, "SortMergeJoin"),
    ) == (2, 1)


def test_day_range_filters_are_pushed_down(spark, small):
    feed = inputs.feed(spark, str(small))
    batches = [
        feed.filter(day_filter)
        for day_filter in day_range_filters(feed, "received_at", 3)
    ]
    assert all(
        re.search(
            r"PushedFilters.*GreaterThanOrEqual\(received_at", physical_plan(batch)
        )
        for batch in batches
    )
    assert sum(batch.count() for batch in batches) == feed.count()


def _iter_scan_shuffle_flags(
    node, is_shuffled: bool = False
) -> Iterator[tuple[str, bool]]:
    """Yield the root paths of each Parquet scan and whether its rows are shuffled before a join filters them."""
    name, children = node.nodeName(), node.children()
    if name.startswith("Scan parquet"):
        yield node.relation().location().rootPaths().toString(), is_shuffled
    for child in map(children.apply, range(children.size())):
        yield from _iter_scan_shuffle_flags(
            child, name == "Exchange" or (is_shuffled and "Join" not in name)
        )


def _assert_scans_not_shuffled(dfs, path_fragment: str) -> None:
    plans = [df.repartition(2)._jdf.queryExecution().executedPlan() for df in dfs]
    roots = [
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        for plan in plans
    ]
    shuffle_flags = [
        is_shuffled
        for root in roots
        for paths, is_shuffled in _iter_scan_shuffle_flags(root)
        if path_fragment in paths
    ]
    assert shuffle_flags and not any(shuffle_flags)


@pytest.mark.parametrize(
    "query, history",
    [
        (scoring.incremental_scorecard, "seen"),
        (duplicates.merge_feed_into_students, "register"),
        (duplicates.append_unseen_records, "digests"),
        (streams.stream_workbook_ingest, "contents"),
    ],
)
def test_large_batch_does_not_shuffle_saved_history(
    spark, small, nothing_broadcast, monkeypatch, query, history
):
    history_dfs = []
    original_history_of = Bundle.history_of
    monkeypatch.setattr(
        Bundle,
        "history_of",
        lambda *args: history_dfs.append(original_history_of(*args)) or history_dfs[-1],
    )
    query(spark, str(small))
    _assert_scans_not_shuffled(history_dfs, f"/{history}/")


def test_reading_table_with_large_upserts_does_not_shuffle_base_table(
    spark, small, nothing_broadcast
):
    _assert_scans_not_shuffled(
        [duplicates.merge_feed_into_students(spark, str(small))], "/register/v1-"
    )
