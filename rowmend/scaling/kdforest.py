"""Balanced k-d trees over NumPy arrays, one per search space, with vectorized construction and traversal.

The nearest-neighbour join uses them twice: on a sample to partition the space into blocks, and on a
single block inside a task. The algorithm is from Friedman, Bentley and Finkel, ACM TOMS 3(3), 1977.
"""

from collections.abc import Iterator

import numpy as np

# Maximum (query, node) pairs per batch. A single query's search radius may cover an entire tree.
VISIT_BATCH_SIZE = 8_192


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - (np.cumsum(lengths) - lengths))[range_idx],
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    """Sum the squares left to right, so rounding never makes a box seem farther than a point inside it."""
    return sum(coords * coords for coords in vectors.T)


def _rows(matrix: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Equivalent to ``matrix[index]``, but several times faster."""
    return matrix.take(index, axis=0)


def _squared_distance_to_box(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each query to its node's bounding box."""
    return _squared_norm(
        queries - np.clip(queries, _rows(low, node), _rows(high, node))
    )


def _tie_break_order(positions: np.ndarray) -> np.ndarray:
    """Return a tie-break key for positions with the same split coordinate, to keep splits balanced."""
    return sum(coords * np.pi ** (-i) for i, coords in enumerate(positions.T))


def _ranks_per_axis(positions: np.ndarray, tie_keys: np.ndarray) -> np.ndarray:
    tie_order = np.argsort(tie_keys, kind="stable")
    ranks = np.empty(positions.shape, dtype=np.int64)
    for axis, values in enumerate(positions.T):
        ranks[tie_order[np.argsort(values[tie_order], kind="stable")], axis] = (
            np.arange(len(positions))
        )
    return ranks


class KdForest:
    """K-d trees over ``positions``. Point ``i`` belongs to tree ``tree_ids[i]``; ids must be consecutive.

    Nodes are stored in parallel arrays, and node ``t`` is the root of tree ``t``. A node covers the
    points ``order[start:start + size]``, whose bounding box runs from ``low`` to ``high``. It is
    split at ``cut`` along its widest ``axis`` into the children ``left`` and ``left + 1``. For a
    leaf, ``left`` is -1.
    """

    def __init__(self, positions: np.ndarray, tree_ids: np.ndarray, leaf_size: int):
        tie_keys = _tie_break_order(positions)
        ranks = _ranks_per_axis(positions, tie_keys)
        order = np.argsort(tree_ids, kind="stable")
        size = np.bincount(tree_ids)
        start = np.cumsum(size) - size
        self.tree_count = len(size)

        levels, node_count = [], 0
        while len(size):
            node, slot = _expand_ranges(start, size)
            point_idx, offsets = order[slot], np.cumsum(size) - size
            low, high = (
                ufunc.reduceat(_rows(positions, point_idx), offsets)
                for ufunc in (np.minimum, np.maximum)
            )
            axis = np.argmax(high - low, axis=1)
            order[slot] = point_idx[
                np.argsort(node * len(positions) + ranks[point_idx, axis[node]])
            ]
            half, is_split = size // 2, size > leaf_size
            pivot = order[start + half]
            node_count += len(size)
            left = np.where(is_split, node_count + 2 * (np.cumsum(is_split) - 1), -1)
            levels.append(
                (
                    start,
                    size,
                    low,
                    high,
                    axis,
                    positions[pivot, axis],
                    tie_keys[pivot],
                    left,
                )
            )
            start = np.column_stack([start, start + half])[is_split].ravel()
            size = np.column_stack([half, size - half])[is_split].ravel()

        self.order = order
        self.positions = positions[order]
        nodes = map(np.concatenate, zip(*levels))
        (
            self.start,
            self.size,
            self.low,
            self.high,
            self.axis,
            self.cut,
            self.cut_tie,
            self.left,
        ) = nodes
        self.regions = self.low, self.high

    def cover_all_space(self) -> None:
        """Extend each node's region from its bounding box to all positions that :meth:`home` routes to it."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        nodes = np.arange(self.tree_count)
        while len(nodes := nodes[self.left[nodes] >= 0]):
            left = self.left[nodes]
            right = self.left[nodes] + 1
            low[left] = low[right] = low[nodes]
            high[left] = high[right] = high[nodes]
            high[left, self.axis[nodes]] = low[right, self.axis[nodes]] = self.cut[
                nodes
            ]
            nodes = np.concatenate([left, right])
        self.regions = low, high

    def home(self, queries: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return the unique leaf that contains each query."""
        node = tree_ids.astype(np.int64)
        tie_keys = _tie_break_order(queries)
        while len(active := np.flatnonzero(self.left[node] >= 0)):
            current = node[active]
            value = queries[active, self.axis[current]]
            cut = self.cut[current]
            node[active] = self.left[current] + (
                (value > cut)
                | ((value == cut) & (tie_keys[active] >= self.cut_tie[current]))
            )
        return node

    def room(self, queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to the boundary of its ``leaf``'s region.

        This is a lower bound on the squared distance to any point outside the region.
        """
        low, high = (_rows(bound, leaf) for bound in self.regions)
        return np.minimum(queries - low, high - queries).min(axis=1) ** 2

    def _promising_leaf(self, queries: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Descend greedily to a leaf via the nearer bounding box.

        For a distant query, this gives a tighter search radius than its containing leaf.
        """
        node = tree_ids.astype(np.int64)
        while len(active := np.flatnonzero(self.left[node] >= 0)):
            left, coords = self.left[node[active]], _rows(queries, active)
            left_dist, right_dist = (
                _squared_distance_to_box(coords, self.low, self.high, child)
                for child in (left, left + 1)
            )
            node[active] = left + (right_dist < left_dist)
        return node

    def _kth_in_leaf(self, queries: np.ndarray, leaf: np.ndarray, k: int) -> np.ndarray:
        query_idx, slot = _expand_ranges(self.start[leaf], self.size[leaf])
        sq_dist = np.full((len(queries), self.size[leaf].max(initial=k)), np.inf)
        sq_dist[query_idx, slot - self.start[leaf][query_idx]] = self._squared_distance(
            queries, query_idx, slot
        )
        return np.partition(sq_dist, k - 1, axis=1)[:, k - 1]

    def _squared_distance(
        self, queries: np.ndarray, query_idx: np.ndarray, slot: np.ndarray
    ) -> np.ndarray:
        return _squared_norm(_rows(queries, query_idx) - _rows(self.positions, slot))

    def reach(self, queries: np.ndarray, tree_ids: np.ndarray, k: int) -> np.ndarray:
        """Return a squared search radius per query that is guaranteed to contain ``k`` points, or infinity."""
        return self._kth_in_leaf(queries, self._promising_leaf(queries, tree_ids), k)

    def leaves_within(
        self, queries: np.ndarray, tree_ids: np.ndarray, sq_radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, leaf) pairs where the leaf's region is within ``sq_radius``."""
        stack = [(np.arange(len(queries)), tree_ids.astype(np.int64))]
        while stack:
            query_idx, node = stack.pop()
            if len(query_idx) > VISIT_BATCH_SIZE:
                stack.extend(zip(np.array_split(query_idx, 2), np.array_split(node, 2)))
                continue
            in_radius = (
                _squared_distance_to_box(_rows(queries, query_idx), *self.regions, node)
                <= sq_radius[query_idx]
            )
            query_idx = query_idx[in_radius]
            node = node[in_radius]
            left = self.left[node]
            is_leaf = left < 0
            if is_leaf.any():
                yield query_idx[is_leaf], node[is_leaf]
            if not is_leaf.all():
                stack.append(
                    (
                        np.repeat(query_idx[~is_leaf], 2),
                        (left[~is_leaf, None] + (0, 1)).ravel(),
                    )
                )

    def nearest(
        self, queries: np.ndarray, tree_ids: np.ndarray, k: int, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point index and squared distance of the ``k`` nearest points within ``sq_radius``.

        Ties are broken by point index.
        """
        sq_radius = np.minimum(sq_radius, self.reach(queries, tree_ids, k))
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for query_idx, leaf in self.leaves_within(queries, tree_ids, sq_radius):
            pair_idx, slot = _expand_ranges(self.start[leaf], self.size[leaf])
            query_idx = query_idx[pair_idx]
            sq_dist = self._squared_distance(queries, query_idx, slot)
            in_radius = sq_dist <= sq_radius[query_idx]
            query_idx, point_idx, sq_dist = map(
                np.concatenate,
                zip(
                    best,
                    (
                        query_idx[in_radius],
                        self.order[slot[in_radius]],
                        sq_dist[in_radius],
                    ),
                ),
            )
            sort_order = np.lexsort((point_idx, sq_dist, query_idx))
            counts = np.bincount(query_idx, minlength=len(queries))
            top_k = sort_order[
                _expand_ranges(np.cumsum(counts) - counts, np.minimum(counts, k))[1]
            ]
            best = query_idx[top_k], point_idx[top_k], sq_dist[top_k]
        return best
