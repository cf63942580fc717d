"""Executor-side logic for the nearest-neighbour join: assigning rows to blocks and searching within a block."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmend.scaling.kdforest import KdForest

QUERIES_AT_ONCE = 2_048
# Exceeds the number of sub-blocks in any block, and is prime so block IDs spread evenly over any number of tasks.
BLOCKS_PER_BLOCK = 1_000_003


def _to_coordinates(rows: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([rows[axis].to_numpy() for axis in axes])


def _get_tree_indices(rows: pa.Table, spaces: pa.Array) -> np.ndarray:
    """Return the index of each row's space in ``spaces``, or -1 if it is absent."""
    return pc.index_in(rows["space"], spaces).fill_null(-1).to_numpy()


class BlockLayout:
    """Partitions search spaces into blocks. The layout is deterministic for a given ``sample`` and size parameters.

    A space with few sampled points is not split, and is hash-partitioned by ``_space_hash`` into one
    of ``shared_blocks`` blocks. Every other space gets a k-d tree with up to ``leaf_size``
    sampled points per leaf, and each leaf is a block.
    """

    def __init__(
        self, sample: pa.Table, axes: Sequence[str], leaf_size: int, shared_blocks: int
    ):
        self.axes = axes
        self.shared_blocks = shared_blocks
        sample = sample.sort_by([(name, "ascending") for name in ("space", *axes)])
        counts = pc.value_counts(sample["space"])
        self.spaces = counts.field("values").filter(
            pc.greater(counts.field("counts"), leaf_size // 4)
        )
        if len(self.spaces):
            sample = sample.filter(pc.is_in(sample["space"], self.spaces))
            self.forest = KdForest(
                _to_coordinates(sample, axes),
                _get_tree_indices(sample, self.spaces),
                leaf_size,
            )
            self.forest.cover_all_space()

    def place(self, rows: pa.Table, k: int | None) -> Iterator[pa.Table]:
        """Assign points (``k`` is None) to their block, or queries to every block that may hold one of their ``k`` nearest.

        ``_block`` becomes the ID of the sub-block within the row's previous block. The squared radius ``_reach``
        is tightened: to the block boundary for a point, and to an upper bound derived from the sample for a
        query. A query can fan out to many blocks, so the result is yielded in chunks, always at least one.
        """
        tree_ids = _get_tree_indices(rows, self.spaces)
        coords = _to_coordinates(rows, self.axes)
        sq_radius = rows["_reach"].to_numpy().copy()
        unsplit_idx = np.flatnonzero(tree_ids < 0)
        split_idx = np.flatnonzero(tree_ids >= 0)
        parent_blocks = rows["_block"].to_numpy()
        payload = rows.drop_columns(["_block", "_reach"]).combine_chunks()

        def assign_blocks(row_idx: np.ndarray, sub_blocks: np.ndarray) -> pa.Table:
            assigned = payload.take(row_idx).append_column(
                "_block", [parent_blocks[row_idx] * BLOCKS_PER_BLOCK + sub_blocks]
            )
            return assigned.append_column("_reach", [sq_radius[row_idx]]).select(
                rows.column_names
            )

        yield assign_blocks(
            unsplit_idx,
            rows["_space_hash"].to_numpy()[unsplit_idx] % self.shared_blocks,
        )
        for start in range(0, len(split_idx), QUERIES_AT_ONCE):
            batch_idx = split_idx[start : start + QUERIES_AT_ONCE]
            if k is None:
                leaf_ids = self.forest.home(coords[batch_idx], tree_ids[batch_idx])
                sq_radius[batch_idx] = np.minimum(
                    sq_radius[batch_idx], self.forest.room(coords[batch_idx], leaf_ids)
                )
                yield assign_blocks(batch_idx, self.shared_blocks + leaf_ids)
            else:
                sq_radius[batch_idx] = np.minimum(
                    sq_radius[batch_idx],
                    self.forest.reach(coords[batch_idx], tree_ids[batch_idx], k),
                )
                for query_idx, leaf_ids in self.forest.leaves_within(
                    coords[batch_idx], tree_ids[batch_idx], sq_radius[batch_idx]
                ):
                    yield assign_blocks(
                        batch_idx[query_idx], self.shared_blocks + leaf_ids
                    )


def _get_position_keys(points: pa.Table, axes: Sequence[str]) -> np.ndarray:
    """Return one key row per point. Points with the same space and coordinates have equal keys."""
    return np.column_stack(
        [
            _get_tree_indices(points, pc.unique(points["space"])),
            _to_coordinates(points, axes),
        ]
    )


def _sort_and_limit_ties(
    points: pa.Table, axes: Sequence[str], order_by: Sequence[str], k: int
) -> pa.Table:
    """Sort the points by ``order_by`` and keep only the first ``k`` at each position."""
    points = points.sort_by(
        [(name, "ascending") for name in order_by], null_placement="at_start"
    )
    position_keys = _get_position_keys(points, axes)
    sort_idx = np.lexsort(position_keys.T)
    keep_mask = np.ones(len(points), dtype=bool)
    keep_mask[sort_idx[k:]] = (
        position_keys[sort_idx[k:]] != position_keys[sort_idx[:-k]]
    ).any(axis=1)
    return points.filter(keep_mask)


def search_block(
    queries: pa.Table,
    points: pa.Table,
    axes: Sequence[str],
    order_by: Sequence[str],
    k: int,
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Find each query's ``k`` nearest points in one block. Return row-aligned queries, points and squared distances."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    points = points.filter(pc.is_in(points["space"], pc.unique(queries["space"])))
    if len(points):
        points = _sort_and_limit_ties(points, axes, order_by, k)
        spaces = pc.unique(points["space"])
        forest = KdForest(
            _to_coordinates(points, axes),
            _get_tree_indices(points, spaces),
            max(16, 3 * k),
        )
        coords = _to_coordinates(queries, axes)
        tree_ids = _get_tree_indices(queries, spaces)
        sq_radius = queries["_reach"].to_numpy()
        searchable_idx = np.flatnonzero(tree_ids >= 0)
        for batch_idx in np.array_split(
            searchable_idx, len(searchable_idx) // QUERIES_AT_ONCE + 1
        ):
            query_idx, point_idx, sq_distances = forest.nearest(
                coords[batch_idx], tree_ids[batch_idx], k, sq_radius[batch_idx]
            )
            matches.append((batch_idx[query_idx], point_idx, sq_distances))
    query_idx, point_idx, sq_distances = map(np.concatenate, zip(*matches))
    return queries.take(query_idx), points.take(point_idx), sq_distances


def _with_row_index(rows: pa.Table) -> pa.Table:
    return rows.append_column("_row", [np.arange(len(rows))])


def _to_list_array(
    neighbours: pa.Table, neighbour_columns: Sequence[str], counts: np.ndarray
) -> pa.ListArray:
    """Pack ``neighbour_columns`` into structs and group them into lists with the lengths in ``counts``."""
    structs = pa.StructArray.from_arrays(
        [neighbours[name].combine_chunks() for name in neighbour_columns],
        neighbour_columns,
    )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), structs)


def collect_nearest(
    queries: pa.Table,
    points: pa.Table,
    axes: Sequence[str],
    order_by: Sequence[str],
    k: int,
    neighbour_columns: Sequence[str],
) -> pa.Table:
    """Add a ``nearest`` column listing the ``neighbour_columns`` of each query's ``k`` nearest points, in order."""
    matched_queries, neighbours, _ = search_block(
        _with_row_index(queries.select(["space", *axes, "_reach"])),
        points,
        axes,
        order_by,
        k,
    )
    counts = np.bincount(matched_queries["_row"].to_numpy(), minlength=len(queries))
    return queries.append_column(
        "nearest", _to_list_array(neighbours, neighbour_columns, counts)
    )


def search_within_block(
    points: pa.Table,
    axes: Sequence[str],
    order_by: Sequence[str],
    k: int,
    neighbour_columns: Sequence[str],
) -> pa.Table:
    """Run a KNN self-join within one block, keeping the first ``k`` points at each position.

    ``nearest`` lists the ``neighbour_columns`` of each point's neighbours. The input ``_reach`` (squared distance to
    the block boundary) becomes ``_depth``, and ``_reach`` becomes the squared distance to the ``k``-th neighbour, or
    infinity. A point is ``settled`` if that neighbour is closer than the boundary. Neighbours of unsettled points are
    needed again, so they are treated as boundary points. ``crowded`` marks positions with ``k`` points, and
    ``leads_crowd`` marks the first point at each of them.
    """
    points = _sort_and_limit_ties(points, axes, order_by, k)
    # A point with an infinite coordinate can have a NaN boundary distance, which fmax replaces with 0.
    sq_radius = np.full(len(points), np.inf)
    sq_boundary_distance = np.fmax(points["_reach"].to_numpy(), 0)
    queries = _with_row_index(points.select(["space", *axes])).append_column(
        "_reach", [sq_radius]
    )
    candidates = _with_row_index(points.drop_columns(["_block", "_reach"]))
    matched_queries, neighbours, sq_distances = search_block(
        queries, candidates, axes, order_by, k
    )
    counts = np.bincount(matched_queries["_row"].to_numpy(), minlength=len(points))
    sq_radius[counts == k] = sq_distances[np.cumsum(counts)[counts == k] - 1]
    # A point with an infinite coordinate has no neighbour in any block, not even itself.
    is_resolved = (counts == 0) | (sq_radius < sq_boundary_distance)
    sq_boundary_distance[
        neighbours["_row"].to_numpy()[np.repeat(~is_resolved, counts)]
    ] = 0
    is_saturated = sq_radius == 0
    is_representative = np.zeros(len(points), dtype=bool)
    _, first_idx = np.unique(
        _get_position_keys(points, axes)[is_saturated], axis=0, return_index=True
    )
    is_representative[np.flatnonzero(is_saturated)[first_idx]] = True
    new_columns = {
        "_reach": sq_radius,
        "_depth": sq_boundary_distance,
        "settled": is_resolved,
        "crowded": is_saturated,
        "leads_crowd": is_representative,
    }
    result = pa.table(
        {name: points[name] for name in points.column_names} | new_columns
    )
    return result.append_column(
        "nearest", _to_list_array(neighbours, neighbour_columns, counts)
    )
