"""Approximate nearest neighbours by cosine similarity: search one small-world graph per shard and merge the results."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.llm.batches import lengths_to_offsets, concat_ranges
from rowmend.llm.small_world import SEARCH_BATCH_SIZE, SmallWorld, layer_sizes
from rowmend.llm.vector_shards import (
    Arrays,
    build_shards,
    search_shards,
    select_valid_vectors,
    vector_type,
)
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_GRAPH_SCHEMA = "members array<int>, node_sizes array<int>, layer_sizes array<int>, neighbours array<int>"
# Graph traversal uses float32. All candidates within this tolerance of the top-k cutoff are rescored in float64.
_ROUNDING_TOLERANCE = 1e-5


def _nonzero_vectors(table: DataFrame, row_id: str, vector: str) -> DataFrame:
    return select_valid_vectors(table, row_id, vector).filter(
        "exists(vector, x -> x != 0)"
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and keeps squared values in range."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(
    vectors: np.ndarray, norms: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities row by row, since a matrix product could round identical vectors differently."""
    return (vectors * query).sum(axis=1) / (norms * np.linalg.norm(query))


def _select_top_k(
    ids: np.ndarray, similarities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.lexsort((ids, -similarities))[:k]
    return ids[top_indices], similarities[top_indices]


def _build_shard(
    _: np.ndarray, vectors: np.ndarray, links: int, beam: int, seed: int
) -> Arrays:
    # Duplicate vectors share a node. As separate nodes they would link only to each other and disconnect the graph.
    unique_vectors, row_to_unique = np.unique(
        _l2_normalize(_rescale_vectors(vectors)), axis=0, return_inverse=True
    )
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(unique_vectors))
    row_to_node = np.argsort(order)[row_to_unique]
    sizes = layer_sizes(len(unique_vectors), links, rng)
    return {
        "vectors": vectors,
        "members": np.argsort(row_to_node, kind="stable").astype(np.int32),
        "node_sizes": np.bincount(row_to_node).astype(np.int32),
        "layer_sizes": np.array(sizes, np.int32),
        "neighbours": SmallWorld.build(
            unique_vectors[order], sizes, links, beam
        ).flat_neighbours(),
    }


def _search_shard(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["ids"]
    members = shard["members"]
    node_sizes = shard["node_sizes"]
    vectors = _rescale_vectors(shard["vectors"].reshape(len(ids), -1))
    queries = _rescale_vectors(queries)
    norms = np.linalg.norm(vectors, axis=1)
    member_offsets = lengths_to_offsets(node_sizes)[:-1]
    graph = SmallWorld.from_flat(
        _l2_normalize(vectors[members[member_offsets]]),
        shard["layer_sizes"],
        shard["neighbours"],
    )
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        candidates = graph.nearest(_l2_normalize(queries[batch]), max(beam, k + 1))
        for query_id, query, nodes, similarities in zip(
            query_ids[batch], queries[batch], *candidates
        ):
            nodes, similarities = nodes[nodes >= 0], similarities[nodes >= 0]
            rows = members[concat_ranges(member_offsets[nodes], node_sizes[nodes])]
            is_not_self = ids[rows] != query_id
            rows = rows[is_not_self]
            approx_scores = np.repeat(similarities, node_sizes[nodes])[is_not_self]
            rows = rows[
                approx_scores
                >= approx_scores[:k].min(initial=np.inf) - _ROUNDING_TOLERANCE
            ]
            yield _select_top_k(
                ids[rows], _cosine_similarities(vectors[rows], norms[rows], query), k
            )


def build_graph_index(
    table: DataFrame,
    row_id: str = "vec_id",
    vector: str = "embedding",
    links: int = 16,
    beam: int = 80,
    shard_size: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Build an index with one row per shard, holding its vectors and flattened adjacency lists (``neighbours``).

    Each node has up to ``links`` neighbours per layer (twice as many in the bottom layer), selected from ``beam``
    candidates. Rows with a null id are excluded, as are vectors that are null, empty, all zeros, or contain a null
    or non-finite component. Other columns are ignored. Empty input produces an empty index.
    """
    if not 2 <= links <= beam:
        raise ValueError(
            "there must be at least two links, and the beam must be at least as wide"
        )
    vectors_df = _nonzero_vectors(table, row_id, vector)
    build_fn = partial(_build_shard, links=links, beam=beam, seed=seed)
    return build_shards(
        vectors_df,
        shard_size,
        build_fn,
        f"vectors {vector_type(vectors_df)}, {_GRAPH_SCHEMA}",
    )


def nearest_by_cosine(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    row_id: str = "vec_id",
    vector: str = "embedding",
    beam: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    A wider ``beam`` improves recall. Ties are broken by the smaller id. Self-matches and vectors of a different
    dimension are excluded, and a query returns fewer than ``k`` rows if there are too few candidates. Invalid
    queries return no rows. Queries are deduplicated, but duplicate index rows can be returned once per occurrence.
    """
    return search_shards(
        index,
        _nonzero_vectors(queries, row_id, vector),
        k,
        partial(_search_shard, k=k, beam=beam),
        "double",
    )


def _brute_force_search(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["ids"]
    vectors = _rescale_vectors(shard["vectors"].reshape(len(ids), -1))
    norms = np.linalg.norm(vectors, axis=1)
    for query_id, query in zip(query_ids, _rescale_vectors(queries)):
        candidates = np.flatnonzero(ids != query_id)
        yield _select_top_k(
            ids[candidates], _cosine_similarities(vectors, norms, query)[candidates], k
        )


def measure_recall(
    results_df: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    k: int,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return the recall@k of ``results_df`` against an exact search, or 1 if the queries have no true neighbours.

    Every query is compared with every vector, so use a sample of the queries when tuning ``beam``.
    """
    ground_truth_df = search_shards(
        index,
        _nonzero_vectors(queries, row_id, vector),
        k,
        partial(_brute_force_search, k=k),
        "double",
    )
    hits_df = results_df.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    return (
        ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)"))
        .first()[0]
    )
