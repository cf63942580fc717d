"""Check the scaling utilities against brute force, mostly with thresholds lowered to exercise large-table paths."""

import itertools
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmend.scaling import lookup, nearest, quantiles
from rowmend.scaling.blocks import search_block
from rowmend.scaling.components import connected_components
from rowmend.scaling.copies import repeat_rows
from rowmend.scaling.kdforest import KdForest
from rowmend.scaling.lookup import Lookup, semi_join
from rowmend.scaling.nearest import NearestNeighbourSearch, PointIndex
from rowmend.scaling.ordering import add_row_numbers, add_running_total
from rowmend.scaling.quantiles import exact_quantiles, order_statistics
from rowmend.scaling.scratch import new_scratch_path, stage
from tests.support.compare import assert_rows_equal, physical_plan


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_local_checkpoint_dir_on_cluster_warns():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "file:/mounted/run")
    with pytest.warns(UserWarning, match="every executor"):
        new_scratch_path(
            SimpleNamespace(
                sparkContext=sc, conf={"spark.checkpoint.dir": "file:/mounted"}
            ),
            "anything",
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_on_cluster_raises(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "anything")


def test_small_lookup_is_broadcast_and_matches_null_keys(table):
    joined_df = Lookup(table([(1, "a"), (None, "b")], "k int, v string"), ["k"]).attach(
        table(zip([1, 2, None]), "k int")
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert_rows_equal(joined_df, [(1, "a"), (2, None), (None, "b")])


def test_lookup_size_is_measured_in_bytes_not_rows(table):
    nested_df = table(
        [(1, [("x" * 10_000,)] * 3)], "k int, v array<struct<text: string>>"
    )
    assert Lookup(nested_df, ["k"]).measured["bytes"] > 30_000


def test_large_lookup_spreads_skewed_key_across_partitions(
    spark, table, tiny_limits, unmerged_partitions
):
    df = spark.range(900, numPartitions=12).selectExpr("if(id % 3 = 0, NULL, id) AS k")
    large_lookup = Lookup(
        table([(None, -1), *((k, 2 * k) for k in range(800))], "k long, v long"), ["k"]
    )
    joined_rows = (
        large_lookup.attach(df).withColumn("task", F.spark_partition_id()).collect()
    )
    expected = [
        (None, -1) if k % 3 == 0 else (k, 2 * k if k < 800 else None)
        for k in range(900)
    ]
    assert_rows_equal([row[:2] for row in joined_rows], expected)
    assert len({row.task for row in joined_rows if row.k is None}) > 2


def test_large_lookup_with_multiple_rows_per_skewed_key_adds_no_duplicates(
    table, tiny_limits
):
    lookup_df = table(
        [(k, 100, v) for k in range(50) for v in "ab"], "k int, weight int, v string"
    )
    joined_df = Lookup(lookup_df, ["k"], rows_per_key="weight").attach(
        table([(1,)] * 100, "k int")
    )
    assert_rows_equal(joined_df.groupBy("v").count(), [("a", 100), ("b", 100)])


def test_large_lookup_spreads_skewed_key_from_single_input_partition(
    spark, table, tiny_limits, unmerged_partitions
):
    df = spark.range(900, numPartitions=1).selectExpr(
        "7L AS k", "id", "map(id, id) AS unhashable"
    )
    joined_df = Lookup(
        table([(k, -k) for k in range(800)], "k long, v long"), ["k"]
    ).attach(df)
    joined_rows = joined_df.select(
        "id", "v", F.spark_partition_id().alias("task")
    ).collect()
    assert_rows_equal(
        [row[:2] for row in joined_rows], [(row_id, -7) for row_id in range(900)]
    )
    assert len({row.task for row in joined_rows}) > 2


def test_large_lookup_matches_join_keys_of_wider_type(table, tiny_limits):
    df = table([(7,)] * 300 + [(1 << 40,)], "k long").repartition(12)
    lookup_df = table([(k, -k) for k in range(800)], "k int, v long")
    assert_rows_equal(
        Lookup(lookup_df, ["k"]).attach(df), [(7, -7)] * 300 + [(1 << 40, None)]
    )
    assert_rows_equal(semi_join(df, lookup_df, ["k"]), [(7,)] * 300)


@pytest.mark.parametrize("words, most_let_through", [(128, 2_000), (1, 20_001)])
def test_bloom_filter_has_no_false_negatives(
    spark, table, tiny_limits, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(lookup, "SIEVE_WORDS", words)
    lookup_keys = [None, *range(0, 20_000, 25)]
    df = table(zip([None, *range(20_000)]), "k long")
    filtered_df = Lookup(table(zip(lookup_keys), "k long"), ["k"]).sieve(df)
    assert "hashpartitioning" not in physical_plan(filtered_df)
    retained_keys = [row.k for row in filtered_df.collect()]
    assert (
        set(lookup_keys) <= set(retained_keys)
        and len(set(retained_keys)) == len(retained_keys) <= most_let_through
    )


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    table, unmerged_partitions
):
    rows = [
        (group, order, order % 7)
        for group, size in (("a", 300), (None, 20), ("b", 1))
        for order in range(size)
    ]
    df = table(rows[::-1], "g string, o int, w int")
    group_sizes = Counter(group for group, *_ in rows)
    assert_rows_equal(
        add_row_numbers(df, ["o"], "n", by=["g"], start=1),
        [(g, o, w, o + 1, group_sizes[g]) for g, o, w in rows],
    )
    assert_rows_equal(
        add_row_numbers(df.filter("g = 'a'"), ["o"], "n"),
        [(g, o, w, o, 300) for g, o, w in rows[:300]],
    )
    running_totals = list(itertools.accumulate(order % 7 for order in range(300)))
    expected = [
        (g, o, w, running_totals[o], running_totals[group_sizes[g] - 1])
        for g, o, w in rows
    ]
    assert_rows_equal(add_running_total(df, ["o"], "w", "s", by=["g"]), expected)


def test_repeat_rows_splits_large_repeat_counts_across_tasks(table):
    repeated_df = repeat_rows(
        table([("a", 20_001), ("b", 2), ("c", 0)], "x string, n long"), F.col("n")
    )
    grouped = repeated_df.withColumn("task", F.spark_partition_id()).groupBy("x")
    assert_rows_equal(
        grouped.agg(F.count("*"), F.count_distinct("task")),
        [("a", 20_001, 4), ("b", 2, 1)],
    )


@pytest.mark.parametrize("few_groups", [False, True])
def test_quantiles_are_exact_on_pathological_distributions(
    table, tiny_limits, few_groups
):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=1500),
        "spike": np.r_[np.full(500, 0.25), rng.random(700)],
        "sentinels": np.r_[rng.random(400), -1.7e308, 1.7e308, 1e12],
        "two values": np.repeat([1.0, 2.0], 200),
        "adjacent doubles": 1 + np.arange(300) * 2.0**-52,
        "four": np.array([1.0, 2, 3, 4]),
        None: np.array([5.0]),
    }
    df = table(
        [("gaps", None), *((g, v) for g, values in groups.items() for v in values)],
        "g string, value double",
    )
    actual_df = exact_quantiles(
        df, ["g"], {"q1": 0.25, "q2": 0.5, "q3": 0.75}, few_groups=few_groups
    )
    probabilities = [0, 1, 0.25, 0.5, 0.75]
    expected = [
        (g, len(values), *np.quantile(values, probabilities).tolist())
        for g, values in groups.items()
    ]
    assert_rows_equal(actual_df, [("gaps", 0, *[None] * len(probabilities)), *expected])


def test_median_of_many_half_point_marks_takes_one_pass(spark, monkeypatch):
    monkeypatch.delattr(quantiles, "_narrow")
    monkeypatch.delattr(quantiles, "_sorted_values")
    monkeypatch.setattr(quantiles, "SMALL_SPAN", 10)
    df = spark.range(201 * 200).selectExpr("id % 2 AS g", "id % 201 / 2 AS value")
    assert_rows_equal(
        exact_quantiles(df, ["g"], {"median": 0.5}, few_groups=True).select("median"),
        [(50.0,)] * 2,
    )


@pytest.mark.parametrize("few_groups", [False, True])
def test_order_statistics_terminate_with_infinite_values(
    table, tiny_limits, few_groups
):
    df = table(
        [(0, value) for value in (-np.inf, *range(200), np.inf)], "g int, value double"
    )
    ranks = {"tenth": "10", "last": "value_count - 1", "beyond": "value_count"}
    assert order_statistics(df, ["g"], ranks, few_groups=few_groups).select(
        *ranks
    ).first() == (9.0, np.inf, None)
    out_of_range_df = order_statistics(
        df, ["g"], {"beyond": "value_count"}, few_groups=few_groups
    )
    assert_rows_equal(out_of_range_df, [(0, 202, -np.inf, np.inf, None)])


def test_connected_components_match_brute_force(table, tiny_limits):
    rng = np.random.default_rng(2)
    chain = rng.permutation(400).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *map(tuple, rng.integers(1000, 1300, (150, 2)).tolist()),
        (-5, -5),
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, {frozenset(group) for group in groups.values()})
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.integers(1, 3),
    st.integers(1, 7),
    st.sampled_from([2, 5, 1000]),
)
def test_kd_forest_matches_brute_force(seed, num_points, num_dims, k, grid_size):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, grid_size, (num_points, num_dims)) / 2
    queries = rng.integers(-grid_size, 2 * grid_size, (20, num_dims)) / 2
    tree_ids = np.arange(num_points) % 2
    query_tree_ids = rng.choice(tree_ids, 20)
    query_indices, point_indices, _ = KdForest(points, tree_ids, 4).nearest(
        queries, query_tree_ids, k, np.full(20, np.inf)
    )
    for i in range(20):
        candidates = np.flatnonzero(tree_ids == query_tree_ids[i])
        expected = candidates[
            np.argsort(
                ((points[candidates] - queries[i]) ** 2).sum(axis=1), kind="stable"
            )[:k]
        ]
        assert point_indices[query_indices == i].tolist() == expected.tolist()


@pytest.mark.parametrize(("crowd", "levels"), [(0, 1), (700, 1), (700, 2)])
def test_nearest_neighbour_join_is_exact_across_blocks(
    table, tiny_limits, monkeypatch, crowd, levels
):
    monkeypatch.setattr(nearest, "MAX_SAMPLE", 2000 if levels == 1 else 100)
    rng = np.random.default_rng(3)
    collinear_points = np.column_stack([np.zeros(500), rng.normal(size=500)])
    points = {
        0: np.r_[
            rng.normal(size=(1500, 2)), collinear_points, np.full((crowd, 2), 0.5)
        ],
        1: rng.normal(size=(3, 2)),
    }
    outliers = rng.normal(size=(30, 2)) * 1000
    dense_cluster = rng.normal(0.5, 0.01, (400, 2))
    queries = {
        0: np.r_[rng.normal(size=(150, 2)), outliers, dense_cluster],
        1: rng.normal(size=(300, 2)),
        2: dense_cluster,
    }
    query_data, point_data = (
        [(s, *xy, i) for s in side for i, xy in enumerate(side[s])]
        for side in (queries, points)
    )
    query_data = table(
        query_data, "space int, x double, y double, query int"
    ).selectExpr("*", "space AS s")
    point_data = table(point_data, "space int, x double, y double, point int")
    search = NearestNeighbourSearch(["x", "y"], ["point"], 5)
    index_tables = {
        name: stage(df)
        for name, df in PointIndex.build(point_data, search, 3000).tables().items()
    }
    assert ("fine_sample" in index_tables) == (levels == 2)
    assert (
        max(Counter(row._block for row in index_tables["points"].collect()).values())
        <= 3 * nearest.MAX_BLOCK
    )
    candidates_by_query = defaultdict(list)
    for row in PointIndex.load(index_tables, search).candidates(query_data).collect():
        candidates_by_query[row.s, row.query].append((row.squared_distance, row.point))
    expected = {
        (space, i): np.argsort(
            ((points[space] - query) ** 2).sum(axis=1), kind="stable"
        )[:5].tolist()
        for space in points
        for i, query in enumerate(queries[space])
    }
    assert {
        key: [point for _, point in sorted(candidates)[:5]]
        for key, candidates in candidates_by_query.items()
    } == expected


def _measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()


def test_kd_forest_memory_is_bounded_when_all_points_are_within_search_radius():
    # The queries are so far from the points that all distances round to the same floating-point value.
    points = np.random.default_rng(4).random((4_000, 2))
    queries = np.full((1_000, 2), 1e18)
    forest = KdForest(points, np.zeros(4_000, int), 16)
    query_tree_ids = np.zeros(1_000, int)
    (_, point_indices, _), peak_mb = _measure_peak_memory_mb(
        lambda: forest.nearest(queries, query_tree_ids, 5, np.full(1_000, np.inf))
    )
    assert point_indices.tolist() == [0, 1, 2, 3, 4] * 1_000
    assert peak_mb < 30


def test_duplicate_coordinates_do_not_skew_block_sizes(table, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_BLOCK", 2_000)
    points_df = table(
        [(0, float(min(i // 5, 10_000)), i) for i in range(60_000)],
        "space int, x double, id int",
    )
    indexed_df = PointIndex.build(
        points_df, NearestNeighbourSearch(["x"], ["id"], 5), 60_000
    ).tables()["points"]
    block_sizes = [size for _, size in indexed_df.groupBy("_block").count().collect()]
    assert sum(block_sizes) == 50_005 and max(block_sizes) <= 3_000


def test_search_memory_is_bounded_for_full_block_of_very_large_table(spark):
    _, block_size = nearest._plan_partitioning(spark.range(1), 10**9)
    rng = np.random.default_rng(5)
    space_column = {"space": np.zeros(block_size, int)}
    points = pa.table(
        space_column
        | {axis: rng.random(block_size) for axis in "xyz"}
        | {"id": np.arange(block_size)}
    )
    queries = pa.table(
        space_column
        | {axis: rng.random(block_size) for axis in "xyz"}
        | {"_reach": np.full(block_size, np.inf)}
    )
    (*_, squared_distances), peak_mb = _measure_peak_memory_mb(
        lambda: search_block(queries, points, "xyz", ["id"], 5)
    )
    assert len(squared_distances) == 5 * block_size and peak_mb < 50
