import math

import numpy as np
import pytest

from rowmend.llm import exact_search, queries, queries_sql, vector_shards
from rowmend.llm.approximate_search import (
    build_graph_index,
    measure_recall,
    nearest_by_cosine,
)
from rowmend.llm.exact_search import build_approximation_file, top_inner_products
from rowmend.llm.small_world import SmallWorld, layer_sizes
from tests.support.compare import assert_rows_equal, connect_duckdb

SCHEMA = "vec_id long, embedding array<float>"
INVALID_ROWS = [
    (901, None),
    (902, []),
    (903, [1.0, None]),
    (904, [math.nan, 1.0]),
    (905, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]
SEARCHES = [
    (build_graph_index, nearest_by_cosine),
    (build_approximation_file, top_inner_products),
]


def cosines(vectors, query):
    return (vectors * query).sum(axis=1) / (
        np.linalg.norm(vectors, axis=1) * np.linalg.norm(query)
    )


def whole_products(vectors, query):
    return np.floor(256 * vectors).astype(int) @ np.floor(256 * query).astype(int)


def brute_force_top_k(rows, query_step, k, score_fn):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    results = []
    for query_id, query in zip(
        ids[ids % query_step == 0].tolist(), vectors[ids % query_step == 0]
    ):
        scores = score_fn(vectors, query)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def skewed_rows():
    """Return random vectors with varying norms, of which a third are identical and a sixth are near-duplicates."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6_000, 24)) * rng.uniform(0.1, 3, (6_000, 1))
    vectors[::3], vectors[1::6] = (
        vectors[0],
        vectors[1] + rng.normal(size=(1_000, 24)) / 100,
    )
    return list(enumerate(vectors.tolist(), -1_000))


def test_graph_search_has_high_recall_and_exact_scores(
    spark, table, skewed_rows, monkeypatch, tmp_path, either_join
):
    monkeypatch.setattr(vector_shards, "QUERIES_PER_BLOCK", 120)
    vectors = table(skewed_rows, SCHEMA)
    build_graph_index(vectors).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(row[0] for row in index.selectExpr("explode(ids)").collect()) == [
        row[0] for row in skewed_rows
    ]
    actual = nearest_by_cosine(
        index, vectors.filter("vec_id % 20 = 0"), 5, beam=48
    ).collect()
    expected = brute_force_top_k(skewed_rows, 20, 5, cosines)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.97
    query_df = vectors.filter("vec_id % 200 = 0")
    top_three_df = table(
        brute_force_top_k(skewed_rows, 200, 3, cosines),
        "query_id long, rank int, vec_id long, score double",
    )
    assert measure_recall(top_three_df, index, query_df, 5) == 0.6
    expected_scores = {(row[0], row[2]): row[3] for row in expected}
    assert all(
        math.isclose(
            row.score,
            expected_scores.get((row.query_id, row.vec_id), row.score),
            rel_tol=1e-14,
        )
        for row in actual
    )


def test_large_graph_has_valid_layers_and_high_recall_with_narrow_beam():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(5_200, 16)).astype(np.float32)
    query_points, points = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [200]
    )
    graph = SmallWorld.build(points, layer_sizes(len(points), 8, rng), links=8, beam=40)
    assert [layer.shape[1] for layer in graph.layers[:3]] == [16, 8, 8]
    for layer in graph.layers:
        assert (
            layer.max() < len(layer)
            and not (layer == np.arange(len(layer))[:, None]).any()
        )
        assert all(len(set(links[links >= 0])) == (links >= 0).sum() for links in layer)
    actual = graph.nearest(query_points, 40)[0][:, :5]
    expected = np.argsort(-query_points @ points.T)[:, :5]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) / 5 >= 0.9


@pytest.mark.parametrize("bits", [1, 6])
def test_exact_search_matches_brute_force(
    table, skewed_rows, bits, monkeypatch, either_join
):
    monkeypatch.setattr(vector_shards, "QUERIES_PER_BLOCK", 120)
    vectors = table(skewed_rows, SCHEMA)
    index = build_approximation_file(vectors, bits=bits, shard_size=1_000)
    assert_rows_equal(
        top_inner_products(index, vectors.filter("vec_id % 20 = 0"), 7),
        brute_force_top_k(skewed_rows, 20, 7, whole_products),
    )


@pytest.mark.parametrize("magnitude", [30, 1e8])
def test_score_bounds_hold_and_prune_most_reads(magnitude):
    shard = exact_search.approximate_shard(
        None, np.random.default_rng(7).normal(size=(5_000, 32)), magnitude, bits=6
    )
    vectors = shard["vectors"]
    for query, (lower_bounds, upper_bounds) in zip(
        vectors[:20], exact_search.score_bounds(shard, vectors[:20])
    ):
        assert (lower_bounds <= vectors @ query).all() and (
            vectors @ query <= upper_bounds
        ).all()
        candidates = np.argsort(-upper_bounds)
        _, scores, num_reads = exact_search.refine_top_k(
            vectors, query, candidates, upper_bounds[candidates], 5
        )
        assert list(scores) == sorted(vectors @ query)[:-6:-1] and num_reads < 250


def test_handles_ties_zero_vectors_and_invalid_rows(table):
    vectors = table(
        [
            (0, [1.0, 0.0]),
            (0, [1.0, 0.0]),
            (3, [2.0, 0.0]),
            (2, [2.0, 0.0]),
            (4, [0.0, 0.0]),
            (5, [-0.001, 0.0]),
            (6, [1.0]),
            *INVALID_ROWS,
        ],
        SCHEMA,
    )
    query_df = vectors.filter("vec_id = 0 OR vec_id > 5 OR vec_id IS NULL")
    assert_rows_equal(
        nearest_by_cosine(build_graph_index(vectors), query_df, 5),
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 5, -1.0)],
    )
    expected_products = [
        (0, 1, 2, 131_072),
        (0, 2, 3, 131_072),
        (0, 3, 4, 0),
        (0, 4, 5, -256),
    ]
    assert_rows_equal(
        top_inner_products(build_approximation_file(vectors), query_df, 5),
        expected_products,
    )


@pytest.mark.parametrize("build, search", SEARCHES)
def test_handles_empty_input_and_column_name_collisions(
    table, cluttered, build, search
):
    vectors = cluttered(
        table([(1, [1.0], 7, 7), (2, [1.0], 7, 7)], SCHEMA + ", id int, vector int")
    )
    index = build(vectors)
    assert_rows_equal(search(index, vectors, 5).drop("score"), [(1, 1, 2), (2, 1, 1)])
    assert (
        search(index, vectors.limit(0), 5).count()
        == search(build(vectors.limit(0)), vectors, 5).count()
        == 0
    )


def test_handles_extreme_vector_magnitudes(table):
    vectors = table(
        [
            (0, [1.0, 1.0]),
            (1, [2.0**120, 0.0]),
            (2, [-(2.0**120), 2.0**120]),
            (3, [2.0**44, 2.0**-8]),
            (4, [2.0**-140] * 2),
        ],
        SCHEMA,
    )
    query_df = vectors.filter("vec_id = 0")
    sqrt_half = math.sqrt(0.5)
    expected_products = [
        (1, exact_search.MAX_MAGNITUDE),
        (3, 2**60 + 256),
        (2, 0),
        (4, 0),
    ]
    assert [
        row[2:]
        for row in sorted(
            top_inner_products(build_approximation_file(vectors), query_df, 4).collect()
        )
    ] == expected_products
    assert_rows_equal(
        nearest_by_cosine(build_graph_index(vectors), query_df, 4).select(
            "vec_id", "score"
        ),
        [(4, 1.0), (1, sqrt_half), (3, sqrt_half), (2, 0.0)],
    )


def test_reports_agree_with_brute_force(spark, medium):
    rows = spark.read.parquet(str(medium / "embeddings.parquet")).collect()
    assert (
        recall(
            queries.approximate_neighbours(spark, str(medium)).collect(),
            brute_force_top_k(rows, 50, 5, cosines),
        )
        >= 0.9
    )
    with connect_duckdb(medium) as connection:
        assert_rows_equal(
            queries.exact_top_k(spark, str(medium)),
            connection.sql(queries_sql.EXACT_TOP_K).fetchall(),
        )
