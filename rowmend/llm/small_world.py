"""Per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Nodes are numbered from the highest level down, so every layer is a prefix of the nodes and node 0 is the entry
point. Each layer is an adjacency matrix with one row of neighbour ids per node, padded with -1. Insertions and
queries traverse the graph in batches, so that NumPy can vectorize each step.
"""

import math
from dataclasses import dataclass

import numpy as np

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 8


def layer_sizes(num_nodes: int, links: int, rng: np.random.Generator) -> list[int]:
    """Sample the node count of each layer, promoting nodes to the next layer with probability ``1 / links``."""
    levels = np.floor(rng.exponential(1 / math.log(links), num_nodes))
    return [int((levels >= level).sum()) for level in range(int(levels.max()) + 1)]


def _top_k_by_similarity(
    nodes: np.ndarray, similarities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-similarities, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(
        similarities, order, 1
    )


@dataclass
class SmallWorld:
    """HNSW graph over unit vectors, using the inner product as the similarity measure."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, points: np.ndarray, sizes: np.ndarray, neighbours: np.ndarray
    ) -> "SmallWorld":
        """Load a graph from the layers concatenated in ``neighbours``. The bottom layer has twice as many links."""
        slots = np.array([2 * sizes[0], *sizes[1:]])
        flat_layers = np.split(
            neighbours, np.cumsum(slots[:-1]) * (len(neighbours) // slots.sum())
        )
        return cls(
            points, [layer.reshape(size, -1) for layer, size in zip(flat_layers, sizes)]
        )

    @classmethod
    def build(
        cls, points: np.ndarray, sizes: list[int], links: int, beam: int
    ) -> "SmallWorld":
        """Build the graph by inserting the points in order, in batches that are small relative to its current size."""
        graph = cls.from_flat(
            points,
            np.array(sizes),
            np.full(links * (sizes[0] + sum(sizes)), -1, np.int32),
        )
        inserted = 1
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                batch = np.arange(
                    inserted,
                    min(
                        sizes[level],
                        inserted + min(SEARCH_BATCH_SIZE, max(inserted // 2, links)),
                    ),
                )
                graph._insert(batch, level, links, beam)
                inserted += len(batch)
        return graph

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes (padded with -1) and similarities, nearest first."""
        return self._walk(0, queries, self._descend(queries, 0), beam)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._walk(upper_level, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until every node in every beam has been expanded."""
        layer = self.layers[level]
        query_indices = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), -1, np.int32)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], similarities[:, 0] = entry_points, np.einsum(
            "ij,ij->i", queries, self.points[entry_points]
        )
        frontier = similarities.copy()
        # The padding value -1 indexes the extra last column, so it always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), np.uint16)
        visited[:, -1] = visited[query_indices[:, 0], entry_points] = 1
        num_expansions = min(EXPANSIONS_PER_STEP, beam)
        while len(active := query_indices[frontier.max(axis=1) > -np.inf]):
            rows = active[:, 0]
            selected = np.argpartition(frontier[rows], -num_expansions, axis=1)[
                :, -num_expansions:
            ]
            is_valid = frontier[active, selected] > -np.inf
            frontier[active, selected] = -np.inf
            neighbours = np.where(
                is_valid[:, :, None], layer[nodes[active, selected]], -1
            ).reshape(len(rows), -1)
            row, col = np.nonzero(visited[active, neighbours] == 0)
            query_idx, node = rows[row], neighbours[row, col]
            # Two expanded nodes can share a neighbour. Deduplicate by keeping only the position written last.
            visited[query_idx, node] = col + 1
            dedup_mask = visited[query_idx, node] == col + 1
            scores = np.full(neighbours.shape, -np.inf, np.float32)
            pairs = queries.take(query_idx[dedup_mask], 0), self.points.take(
                node[dedup_mask], 0
            )
            scores[row[dedup_mask], col[dedup_mask]] = np.einsum("ij,ij->i", *pairs)
            merged_scores = np.hstack([similarities[rows], scores])
            top_indices = np.argpartition(merged_scores, -beam, axis=1)[:, -beam:]
            similarities[rows] = np.take_along_axis(merged_scores, top_indices, 1)
            nodes[rows] = np.take_along_axis(
                np.hstack([nodes[rows], neighbours]), top_indices, 1
            )
            frontier[rows] = np.take_along_axis(
                np.hstack([frontier[rows], scores]), top_indices, 1
            )
        return _top_k_by_similarity(
            np.where(similarities > -np.inf, nodes, -1), similarities, beam
        )

    def _insert(self, batch: np.ndarray, top_level: int, links: int, beam: int) -> None:
        queries = self.points[batch]
        # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
        batch_similarities = queries @ queries.T
        np.fill_diagonal(batch_similarities, -np.inf)
        entry_points = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            nodes, similarities = self._walk(level, queries, entry_points, beam)
            entry_points = nodes[:, 0]
            candidates = np.hstack(
                [nodes, np.broadcast_to(batch, batch_similarities.shape)]
            ), np.hstack([similarities, batch_similarities])
            selected = self._diverse(*_top_k_by_similarity(*candidates, beam), links)
            self.layers[level][batch, :links] = selected
            self._link_back(
                self.layers[level],
                selected[selected >= 0],
                batch[np.nonzero(selected >= 0)[0]],
            )

    def _diverse(
        self, nodes: np.ndarray, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` of each row's sorted candidates using the HNSW neighbour selection heuristic.

        Candidates that are closer to an already selected neighbour than to the query only fill the remaining slots.
        """
        points = self.points[nodes]
        pairwise = points @ points.transpose(0, 2, 1)
        is_valid = similarities > -np.inf
        is_diverse = is_valid.copy()
        for i in range(nodes.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_diverse[:, remaining] &= ~(
                is_diverse[:, i, None]
                & (pairwise[:, i, remaining] > similarities[:, remaining])
            )
        order = np.argsort(~is_diverse, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(np.where(is_valid, nodes, -1), order, 1)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges from ``sources`` to ``new_nodes``, pruning any node that exceeds the maximum degree."""
        new_edges = np.flatnonzero((layer[sources] != new_nodes[:, None]).all(axis=1))
        order = new_edges[np.argsort(sources[new_edges], kind="stable")]
        unique_sources, first_idx, row = np.unique(
            sources[order], return_index=True, return_inverse=True
        )
        col = np.arange(len(order)) - first_idx[row]
        new_neighbours = np.full(
            (len(unique_sources), col.max(initial=0) + 1), -1, np.int32
        )
        new_neighbours[row, col] = new_nodes[order]
        nodes = -np.sort(-np.hstack([layer[unique_sources], new_neighbours]), axis=1)
        max_degree = layer.shape[1]
        degrees = (nodes >= 0).sum(axis=1)
        layer[unique_sources] = nodes[:, :max_degree]
        rows_to_prune = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
        for start in range(0, len(rows_to_prune), SEARCH_BATCH_SIZE):
            rows = rows_to_prune[start : start + SEARCH_BATCH_SIZE]
            neighbours = nodes[rows, : degrees[rows[-1]]]
            similarities = np.einsum(
                "ijk,ik->ij", self.points[neighbours], self.points[unique_sources[rows]]
            )
            similarities[neighbours < 0] = -np.inf
            layer[unique_sources[rows]] = self._diverse(
                *_top_k_by_similarity(neighbours, similarities, neighbours.shape[1]),
                max_degree,
            )
