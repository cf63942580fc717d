"""Exact top-k inner product search over integer vectors, using vector-approximation files (Weber et al., 1998).

Each shard quantizes every dimension into roughly equal-frequency cells and stores each vector's cell indices.
A search scans only those indices, which give a lower and an upper bound on each score. Distance is the negated
score, so visiting candidates by ascending distance lower bound means visiting them by descending score upper bound.
The search stops as soon as no remaining candidate can reach the k-th best score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rowmend.llm.vector_shards import (
    Arrays,
    build_shards,
    search_shards,
    select_valid_vectors,
)
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SCALE = 256
MAX_BOUNDS_PER_BATCH = 1 << 20
INITIAL_READ_SIZE = 16
# Components and scores are clamped to the largest bigint that is exactly representable as a double.
MAX_MAGNITUDE = 2**63 - 1024

_SHARD_SCHEMA = "cells array<byte>, cell_lows array<long>, cell_highs array<long>, vectors array<long>"


def _to_fixed_point(vectors: np.ndarray, scale: float) -> np.ndarray:
    return (
        np.floor(vectors.astype(np.float64) * scale)
        .clip(-MAX_MAGNITUDE, MAX_MAGNITUDE)
        .astype(np.int64)
    )


def _dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors) @ np.abs(query).astype(np.float64)).max() < MAX_MAGNITUDE / 2:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-MAX_MAGNITUDE, MAX_MAGNITUDE)
        .astype(np.int64)
    )


def approximate_shard(
    _: np.ndarray, given: np.ndarray, scale: float, bits: int
) -> Arrays:
    """Return a shard's fixed-point vectors, their ``cells``, and the min and max of each cell in each dimension."""
    vectors = _to_fixed_point(given, scale)
    sorted_values = np.sort(vectors, axis=0).T
    lows = sorted_values[:, np.arange(1 << bits) * len(vectors) >> bits]
    cells = np.column_stack(
        [
            np.searchsorted(edges, values, "right") - 1
            for edges, values in zip(lows, vectors.T)
        ]
    )
    highs = lows.copy()
    for dim_highs, dim_cells, values in zip(highs, cells.T, vectors.T):
        np.maximum.at(dim_highs, dim_cells, values)
    return {
        "cells": cells.astype(np.int8),
        "cell_lows": lows,
        "cell_highs": highs,
        "vectors": vectors,
    }


def score_bounds(
    shard: Arrays, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper bounds on every vector's score, derived from its cells."""
    dims = np.arange(queries.shape[1])
    cells = shard["cells"].reshape(-1, len(dims))
    lows, highs = (
        shard[name].reshape(len(dims), -1).astype(np.float64)
        for name in ("cell_lows", "cell_highs")
    )
    # The bounds are exact in float64 unless the values are huge, in which case cells are widened by the rounding error.
    magnitudes = np.maximum(np.abs(lows), np.abs(highs))
    is_exact = (
        magnitudes.max() * np.abs(queries).sum(axis=1, dtype=np.float64).max() < 2**51
    )
    tolerance = 0 if is_exact else magnitudes * len(dims) * 2.0**-50
    centres = ((highs + lows) / 2)[dims, cells].T
    radii = ((highs - lows) / 2 + tolerance)[dims, cells].T
    batch_size = max(1, MAX_BOUNDS_PER_BATCH // len(cells))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(np.float64)
        approx_scores = batch @ centres
        max_errors = np.abs(batch) @ radii
        bounds = approx_scores - max_errors, approx_scores + max_errors
        yield from zip(
            *(bounds if is_exact else np.clip(bounds, -MAX_MAGNITUDE, MAX_MAGNITUDE))
        )


def refine_top_k(
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` candidate rows, their exact scores, and the number of vectors read.

    ``candidates`` must be sorted by descending ``upper_bounds``.
    """
    top_k = candidates[:0]
    scores = np.empty(0, np.int64)
    n_read = 0
    while n_read < len(candidates) and (
        len(top_k) < k or upper_bounds[n_read] >= scores[-1]
    ):
        batch = candidates[n_read : n_read + max(INITIAL_READ_SIZE, n_read)]
        n_read += len(batch)
        top_k = np.concatenate([top_k, batch])
        scores = np.concatenate([scores, _dot_products(vectors[batch], query)])
        # Shards are sorted by id, so breaking ties by row index favours the smaller id.
        top_indices = np.lexsort((top_k, -scores))[:k]
        top_k = top_k[top_indices]
        scores = scores[top_indices]
    return top_k, scores, n_read


def _search_shard(
    shard: Arrays, query_ids: np.ndarray, given: np.ndarray, scale: float, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["ids"]
    queries = _to_fixed_point(given, scale)
    vectors = shard["vectors"].reshape(len(ids), -1)
    for query_id, query, (lower_bounds, upper_bounds) in zip(
        query_ids, queries, score_bounds(shard, queries)
    ):
        self_matches = slice(
            np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
        )
        lower_bounds[self_matches], upper_bounds[self_matches] = -np.inf, np.nan
        threshold = np.partition(lower_bounds, -k)[-k] if len(ids) > k else -np.inf
        candidates = np.flatnonzero(upper_bounds >= threshold)
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        top_k, scores, _ = refine_top_k(
            vectors, query, candidates, upper_bounds[candidates], k
        )
        yield ids[top_k], scores


def build_approximation_file(
    table: DataFrame,
    row_id: str = "vec_id",
    vector: str = "embedding",
    scale: float = SCALE,
    bits: int = 6,
    shard_size: int = 32_768,
) -> DataFrame:
    """Index all valid rows, converting each component x to ``floor(scale * x)`` and one of ``2 ** bits`` cells.

    Rows with a null id are skipped, as are vectors that are null, empty, or contain a null or non-finite component.
    Other columns are ignored. Empty input gives an empty index. Values beyond 64 bits are clamped to ``MAX_MAGNITUDE``.
    """
    if not 1 <= bits <= 7:
        raise ValueError("a cell number must have 1 to 7 bits")
    build_fn = partial(approximate_shard, scale=scale, bits=bits)
    return build_shards(
        select_valid_vectors(table, row_id, vector), shard_size, build_fn, _SHARD_SCHEMA
    )


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    row_id: str = "vec_id",
    vector: str = "embedding",
    scale: float = SCALE,
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and integer ``score``.

    Ties go to the smaller id. A query never matches its own id or a vector of a different dimension, and returns
    fewer than ``k`` rows if there are too few candidates. Invalid queries return no rows. Duplicate queries are
    deduplicated, while duplicate index rows are returned once per occurrence.
    """
    search_fn = partial(_search_shard, scale=scale, k=k)
    return search_shards(
        index, select_valid_vectors(queries, row_id, vector), k, search_fn, "long"
    )
