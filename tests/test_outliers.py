"""Tests that compare the outlier detectors with brute-force reference implementations."""

import math

import numpy as np
import pytest

from rowmend.operators.outliers import segments as k_means
from rowmend.operators.outliers.density import density_outliers
from rowmend.operators.outliers.isolation import average_path_length, isolation_outliers
from rowmend.operators.outliers.segments import segment_outliers
from rowmend.queries import outliers
from tests.support.compare import assert_rows_equal

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture
def points_table(table):
    return lambda points: table(
        [(i, *p) for i, p in enumerate(points)], "id long, a double, b double, c double"
    )


def _to_feature_matrix(rows) -> np.ndarray:
    return np.array([row[1:4] for row in rows]).reshape(-1, 3)


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left[:, None] - right[None]) ** 2).sum(axis=2)


def _assert_dbscan_roles(rows) -> None:
    rows = sorted(rows, key=lambda row: row[1:4])
    adjacency = (
        _pairwise_squared_distances(_to_feature_matrix(rows), _to_feature_matrix(rows))
        <= 9
    )
    core_mask = adjacency.sum(axis=1) >= 5
    labels = np.zeros(len(rows), dtype=int)
    for seed in np.flatnonzero(core_mask):
        cluster_id, frontier = labels.max() + 1, np.arange(len(rows)) == seed
        while (frontier := frontier & core_mask & (labels == 0)).any():
            labels[frontier] = cluster_id
            frontier = adjacency[frontier].any(axis=0)
    min_cluster_ids = [
        min(labels[adjacency[i] & core_mask].tolist(), default=None)
        for i in range(len(rows))
    ]
    roles = [
        "core" if is_core else "border" if cluster_id else "noise"
        for is_core, cluster_id in zip(core_mask, min_cluster_ids)
    ]
    assert [row[4:] for row in rows] == list(zip(roles, min_cluster_ids))


def test_dbscan_roles_on_student_data(spark, small):
    rows = outliers.density_outliers(spark, str(small)).collect()
    assert {row.role for row in rows} == {"core", "border", "noise"}
    _assert_dbscan_roles(rows)


def test_dbscan_roles_at_radius_boundary_and_in_dense_regions(
    points_table, tiny_limits
):
    rng = np.random.default_rng(4)
    radius_boundary_points = [
        (x, 0, 0) for x in (0, 3, 6, 9.0000001, 12) for _ in range(5)
    ]
    shared_border_points = [(x, 20, 0) for x in (-1, -1, -1, 0, 3, 6, 7, 7, 7)]
    barely_connected_points = [
        (x, 40, 0) for x in (0.8, 1.7, 4.69, 5.1) for _ in range(5)
    ]
    dense_points = [
        *rng.normal(60, 0.05, (300, 3)),
        *rng.uniform(50, 72, (500, 3)),
        *[(90, 90, 90)] * 200,
    ]
    points = [
        *radius_boundary_points,
        *shared_border_points,
        *barely_connected_points,
        *dense_points,
    ]
    rows = density_outliers(points_table(points), FEATURE_COLUMNS, 3, 5).collect()
    assert len(rows) == len(points)
    _assert_dbscan_roles(rows)


def _best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(40):
        centroids = rng.permutation(np.unique(points, axis=0))[:k]
        for _ in range(40):
            labels = _pairwise_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        best_inertia = min(
            best_inertia,
            _pairwise_squared_distances(points, centroids).min(axis=1).sum(),
        )
    return best_inertia


def _assert_valid_segments(rows) -> None:
    points = _to_feature_matrix(rows)
    labels, distances, is_outlier = (
        np.array([row[i] for row in rows]) for i in (4, 5, 6)
    )
    k = min(3, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == i].mean(axis=0) for i in range(k)])
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )
    assert (
        _pairwise_squared_distances(points, centroids).min(axis=1)
        >= distances**2 - 1e-9
    ).mean() >= 0.99
    assert (distances**2).sum() <= 1.1 * _best_kmeans_inertia(points, k) + 1e-18
    thresholds = np.array(
        [
            distances[labels == i].mean() + 3 * distances[labels == i].std()
            for i in range(k)
        ]
    )
    assert (is_outlier == (distances > thresholds[labels] + 1e-12)).all()


def test_kmeans_raises_when_not_converged(spark, small, monkeypatch):
    monkeypatch.setattr(k_means, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        outliers.segment_outliers(spark, str(small))


def test_kmeans_segments_on_student_data(spark, small):
    rows = outliers.segment_outliers(spark, str(small)).collect()
    assert any(row.is_outlier for row in rows)
    _assert_valid_segments(rows)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(0.1, 0.1, 0.1)] * 7, id="one position"),
        pytest.param([(0.1, 2, 3)] * 3 + [(0.7, 2, 3)] * 7, id="two positions"),
        pytest.param(
            [(0, 0, 0), (0.001, 0, 0), (100, 0, 0)], id="three positions in two cells"
        ),
        pytest.param(
            [
                *np.random.default_rng(5).normal(50, 0.1, (400, 3)),
                (0, 0, 0),
                (99, 0, 99),
            ],
            id="two strays",
        ),
        pytest.param(
            [
                *np.random.default_rng(6).normal(20, (0.2, 0.01, 0.01), (200, 3)),
                *[(90, 90, 90)] * 200,
                (90, 90, 91),
            ],
            id="two tight crowds",
        ),
    ],
)
def test_kmeans_segments_on_degenerate_input(points_table, points):
    flagged_df, segments_df = segment_outliers(points_table(points), FEATURE_COLUMNS)
    rows = flagged_df.collect()
    _assert_valid_segments(rows)
    assert segments_df.count() == len({row.segment for row in rows})


def _isolation_path_lengths(
    points: np.ndarray, sample: np.ndarray, rng: np.random.Generator, depth: int = 0
) -> np.ndarray:
    splittable_axes = [axis for axis in range(3) if len(set(sample[:, axis])) > 1]
    if depth == 8 or not splittable_axes:
        return np.full(len(points), depth + average_path_length(len(sample)))
    axis = rng.choice(splittable_axes)
    split_value = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
    path_lengths = np.empty(len(points))
    for compare in (np.less, np.greater_equal):
        mask = compare(points[:, axis], split_value)
        path_lengths[mask] = _isolation_path_lengths(
            points[mask], sample[compare(sample[:, axis], split_value)], rng, depth + 1
        )
    return path_lengths


def test_isolation_scores_approximate_larger_reference_forest(spark, small):
    rows = outliers.isolation_outliers(spark, str(small)).collect()
    points = _to_feature_matrix(rows)
    rng = np.random.default_rng(7)
    mean_path_lengths = np.mean(
        [
            _isolation_path_lengths(points, rng.permutation(points)[:256], rng)
            for _ in range(600)
        ],
        axis=0,
    )
    scores = np.array([row.anomaly_score for row in rows])
    assert average_path_length(256) == pytest.approx(10.2448, abs=1e-4)
    assert (
        np.abs(scores - 2 ** (-mean_path_lengths / average_path_length(256))).max()
        <= 0.06
    )
    assert [row.is_outlier for row in rows] == (
        scores >= np.sort(scores)[-math.ceil(len(rows) / 100)]
    ).tolist()


@pytest.mark.parametrize("count", [1, 2, 300])
def test_isolation_score_is_one_half_for_identical_points(points_table, count):
    scored_df = isolation_outliers(
        points_table([(1, 2, 3)] * count), FEATURE_COLUMNS
    ).select("anomaly_score", "is_outlier")
    assert_rows_equal(scored_df, [(0.5, True)] * count)


def test_fitted_models_are_independent_of_partitioning(points_table):
    df = points_table(np.random.default_rng(8).uniform(0, 100, (600, 3)))
    assert_rows_equal(
        isolation_outliers(df.repartition(7), FEATURE_COLUMNS),
        isolation_outliers(df.coalesce(1), FEATURE_COLUMNS),
    )
    assert_rows_equal(
        segment_outliers(df.repartition(7), FEATURE_COLUMNS)[0],
        segment_outliers(df.coalesce(1), FEATURE_COLUMNS)[0],
    )


@pytest.mark.parametrize(
    "query",
    [outliers.density_outliers, outliers.segment_outliers, outliers.isolation_outliers],
)
def test_returns_empty_result_without_valid_rows(spark, hollow, query):
    assert query(spark, str(hollow)).count() == 0
