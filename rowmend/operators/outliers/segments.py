"""Outlier detection by distance from the centroid of each row's k-means segment.

Spark ML initialises k-means from a sample that depends on the partitioning, so reruns can produce
different segments. Here the initial centroids are the best of many restarts on a coarse grid summary
of all rows. This is deterministic and close enough to the optimum to converge in a few full passes.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import quoted
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import checkpoint_with_metrics

# Grid summary: cell budget, maximum refinements, and the tolerated within-cell share of the squared error.
GRID_CELLS = 64**3
MAX_SUMMARIES = 5
HIDDEN_SHARE = 0.05

# K-means: restarts on the summary, and the fraction of rows that may still change segment at convergence.
STARTS = 12
SETTLED_SHARE = 0.001
MAX_PASSES = 200


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    differences = [
        [f"({quoted(name)} - {x!r}D)" for name, x in zip(features, centroid)]
        for centroid in centroids.tolist()
    ]
    return F.array(
        *[
            F.expr(" + ".join(f"{term} * {term}" for term in terms))
            for terms in differences
        ]
    )


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _grid_summary(
    rows: DataFrame, features: Sequence[str], centroids: np.ndarray, scale: float
) -> np.ndarray:
    """Return the count, variance and mean per cell of a grid that coarsens with distance from the centroids.

    There are at most about ``GRID_CELLS`` cells around each centroid.
    """
    names = [quoted(name) for name in features]
    max_bin = int(GRID_CELLS ** (1 / len(features))) // 2
    assigned = rows.withColumn(
        "_around",
        F.get(F.lit(centroids.tolist()), _nearest_centroid(features, centroids)),
    )
    bin_exprs = [
        f"floor(5 * asinh(({name} - _around[{i}]) / {scale:.6e}))"
        for i, name in enumerate(names)
    ]
    cells = assigned.groupBy(
        "_around",
        *[
            F.expr(f"greatest(least({expr}, {max_bin}), -{max_bin})")
            for expr in bin_exprs
        ],
    )
    variance = F.expr(" + ".join(f"var_pop({name})" for name in names))
    summary = cells.agg(
        F.array(F.count("*"), variance, *map(F.avg, names)).alias("figures")
    )
    return np.array([cell["figures"] for cell in sorted(summary.collect())])


def _fit_weighted_kmeans(
    weights: np.ndarray, points: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Return the inertia and centroids of the best weighted k-means++ run (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def fit_once() -> tuple[float, np.ndarray]:
        centroids, sampling_weights = [], weights
        while len(centroids) < k and sampling_weights.sum() > 0:
            centroids.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(MAX_PASSES):
            labels, previous = squared_distances(centroids).argmin(axis=0), centroids
            centroids = np.array(
                [
                    np.average(points[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
            if np.array_equal(centroids, previous):
                break
        return weights @ squared_distances(centroids).min(axis=0), centroids

    # Compare in single precision so that rounding error doesn't break ties between equally good runs.
    return min(
        (fit_once() for _ in range(STARTS)), key=lambda result: np.float32(result[0])
    )


def _init_centroids(rows: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Fit initial centroids on a grid summary, refining it until the within-cell share of the error is small."""
    names = [quoted(name) for name in features]
    variance, *mean = rows.agg(
        F.expr(" + ".join(f"var_pop({name})" for name in names)),
        *map(_stable_mean, names),
    ).first()
    centroids = np.array([mean])
    for _ in range(MAX_SUMMARIES):
        summary = _grid_summary(rows, features, centroids, math.sqrt(variance) or 1)
        weights = summary[:, 0]
        within_cell_error = summary[:, 0] @ summary[:, 1]
        inertia, centroids = _fit_weighted_kmeans(weights, summary[:, 2:], k)
        if within_cell_error <= HIDDEN_SHARE * (inertia + within_cell_error):
            break
        variance = (inertia + within_cell_error) / weights.sum()
    return centroids


def _find_farthest_point(
    rows: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every row coincides with a centroid."""
    nearest_distance = F.array_min(_squared_distances(features, centroids))
    max_distance, *point = rows.agg(
        F.max(F.struct(nearest_distance, *map(quoted, features)))
    ).first()[0]
    return point if max_distance > 0 else None


def _run_lloyd_iterations(
    rows: DataFrame, features: Sequence[str], centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all rows. Return the centroids used for assignment and the resulting segment means."""
    mean = F.array(*[_stable_mean(quoted(name)) for name in features]).alias("mean")
    previous_centroids = None
    for _ in range(MAX_PASSES):
        while len(centroids) < k and (
            farthest := _find_farthest_point(rows, features, centroids)
        ):
            centroids = np.vstack([centroids, farthest])
            previous_centroids = None
        segment = _nearest_centroid(features, centroids)
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else segment != _nearest_centroid(features, previous_centroids)
        )
        aggregates = [
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            mean,
        ]
        stats = sorted(rows.groupBy(segment.alias("number")).agg(*aggregates).collect())
        if sum(row.moved for row in stats) <= SETTLED_SHARE * sum(
            row.size for row in stats
        ):
            return previous_centroids, centroids
        previous_centroids = centroids[[row.number for row in stats]]
        centroids = np.array([row.mean for row in stats])
    raise RuntimeError(
        f"the segments have not settled after {MAX_PASSES} passes over the rows"
    )


def _stable_mean(name: str) -> Column:
    """Return a mean aggregate that is exact for constant values, where sum / count may have rounding error."""
    return F.when(F.min(name) == F.max(name), F.min(name)).otherwise(F.avg(name))


def segment_outliers(
    rows: DataFrame, features: Sequence[str], k: int = 3, deviations: float = 3.0
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``segment``, ``distance`` and ``is_outlier``, and each segment's centroid and threshold.

    Segments are numbered in lexicographic order of their centroids. A segment's ``distance_limit``
    is ``deviations`` standard deviations above the mean distance of its rows.
    """
    rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    assignment_centroids = centroids = np.zeros((1, len(features)))
    if metrics["rows"]:
        assignment_centroids, centroids = _run_lloyd_iterations(
            rows, features, _init_centroids(rows, features, k), k
        )

    order = np.lexsort(centroids.T[::-1])
    assigned = rows.withColumn(
        "segment",
        F.get(
            F.lit(np.argsort(order).tolist()),
            _nearest_centroid(features, assignment_centroids),
        ),
    )
    assigned = assigned.withColumn(
        "distance",
        F.sqrt(F.get(_squared_distances(features, centroids[order]), "segment")),
    )
    threshold = _stable_mean("distance") + deviations * F.stddev_pop("distance")
    centroid = F.struct(*[_stable_mean(quoted(name)).alias(name) for name in features])
    segments = Lookup(
        assigned.groupBy("segment").agg(
            centroid.alias("centre"), threshold.alias("distance_limit")
        ),
        ["segment"],
    )
    flagged = segments.attach(assigned).withColumn(
        "is_outlier", F.expr("distance > distance_limit")
    )
    return flagged.drop("centre", "distance_limit"), segments.table
