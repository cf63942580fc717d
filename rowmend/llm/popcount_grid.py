"""Hamming-distance self-join of 64-bit fingerprints, implemented as a range join on their popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit moves the point
by one step, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance.
Points are unary-encoded: a count of n sets the n low bits of its segment. The Manhattan distance is then the
popcount of an XOR.

A single grid over all axes would have thousands of cells in range, so the axes are split across enough grids that
any two points in range are at most one step apart in at least one. In each grid, a point is a *resident* of its own
cell and is replicated as a *visitor* to the cells one step below. Each task subdivides its cells along the remaining
axes and compares residents with the other points in the same subcell, first by the lower bound and then by exact
distance. It emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size
from rowmend.scaling.components import union_roots
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import get_task_count
from rowmend.scaling.scratch import checkpoint_with_metrics
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Narrow segments give the tightest bound: with 16 such axes, about 1 in 300,000 random pairs shares a cell.
SEGMENT_BITS = 2
# Larger cells are split into tiles of about this many points, and each pair of tiles is compared separately.
POINTS_PER_TILE = 50_000
# Skewed cells are detected from a sample with this many points per tile. It affects the tiling, never the result.
SAMPLED_PER_TILE = 20
POINTS_PER_TASK = 100_000
ROWS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 500_000
FIRST_PARTNERS = 8

_SEGMENTS = range(0, 64, SEGMENT_BITS)
_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1


def _signed_long_literal(bits: int) -> str:
    return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"


def _axis_mask(shifts: Iterable[int]) -> int:
    return sum(_SEGMENT_MASK << shift for shift in shifts)


def _to_grid_point(fingerprint_col: str) -> Column:
    counts = {
        shift: f"bit_count(shiftright({fingerprint_col}, {shift}) & {_SEGMENT_MASK})"
        for shift in _SEGMENTS
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
            for shift, count in counts.items()
        )
    )


def _assign_grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Assign each point to its own cell in every grid and replicate it to the cells one step below."""
    num_grids = max_distance // 2 + 1
    step_structs = []
    for grid in range(num_grids):
        axes = [_SEGMENT_MASK << shift for shift in _SEGMENTS[grid::num_grids]]
        steps = [0, *axes] if max_distance >= num_grids else [0]
        step_structs += [
            f"named_struct('grid', {_signed_long_literal(sum(axes))}, 'axis', {_signed_long_literal(axis)})"
            for axis in steps
        ]
    # Right-shifting a unary count within its segment decrements it.
    cell_expr = "(point & grid & ~axis) | (shiftrightunsigned(point & axis, 1) & axis)"
    return (
        points.selectExpr("*", f"inline(array({', '.join(step_structs)}))")
        .filter("axis = 0 OR (point & axis) != 0")
        .selectExpr(
            f"xxhash64(grid, {cell_expr}) AS cell",
            "axis != 0 AS is_visitor",
            "fingerprint",
        )
    )


def _assign_comparison_blocks(points: DataFrame, max_distance: int) -> DataFrame:
    """Return the cell assignments with a blocking key, ``meeting``, that identifies a whole cell or a tile pair."""
    sample_interval = max(1, POINTS_PER_TILE // SAMPLED_PER_TILE)
    sample_df = _assign_grid_cells(
        points.filter(f"pmod(xxhash64('sample', fingerprint), {sample_interval}) = 0"),
        max_distance,
    )
    num_tiles = F.ceil(F.count("*") * sample_interval / POINTS_PER_TILE).alias("tiles")
    skewed_cells = Lookup(
        sample_df.groupBy("cell").agg(num_tiles).filter("tiles > 1"), ["cell"]
    )
    return (
        skewed_cells.attach(_assign_grid_cells(points, max_distance))
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .withColumn(
            "meeting", F.expr("xxhash64(cell, least(own, other), greatest(own, other))")
        )
        .select("meeting", "is_visitor", "fingerprint")
    )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine sorted rows into large batches without splitting a comparison block across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_AT_ONCE:
            combined = pa.concat_batches(buffer)
            last_block_start = np.searchsorted(
                combined["meeting"], batch["meeting"][-1].as_py()
            )
            yield combined[:last_block_start]
            buffer = [combined[last_block_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _to_grid_points_numpy(fingerprints: np.ndarray) -> np.ndarray:
    """Recompute :func:`_to_grid_point` in NumPy inside a task, which is cheaper than shuffling the points."""
    counts = (
        (shift, np.bitwise_count(fingerprints >> shift & _SEGMENT_MASK))
        for shift in _SEGMENTS
    )
    return sum(((1 << count) - 1).astype(np.uint64) << shift for shift, count in counts)


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _iter_candidate_pairs(
    cells: np.ndarray,
    is_visitor: np.ndarray,
    components: np.ndarray,
    max_candidates: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same cell that could add an edge, up to ``max_candidates`` per row.

    Pairs of two visitors or two members of the cell's largest component are skipped, which keeps dense clusters cheap.
    """
    component_rank = np.bincount(components)[components] * len(components) + components
    max_rank = np.zeros(len(cells), np.int64)
    np.maximum.at(max_rank, cells, component_rank)
    # Sort order within a cell: other residents, other visitors, then the largest component's residents and visitors.
    sort_keys = cells * 4 + (component_rank == max_rank[cells]) * 2 + is_visitor
    order = np.argsort(sort_keys, kind="stable")
    offsets = lengths_to_offsets(np.bincount(sort_keys, minlength=4 * len(cells)))
    cell_base = sort_keys[order] // 4 * 4
    category = sort_keys[order] % 4
    starts = np.where(category == 0, np.arange(len(cells)) + 1, offsets[cell_base + 2])
    ends = np.select(
        [category == 0, category == 1],
        [offsets[cell_base + 4], offsets[cell_base + 3]],
        starts,
    )
    counts = np.minimum(ends - starts, max_candidates)
    for chunk in slice_by_size(counts, PAIRS_AT_ONCE):
        yield np.repeat(order[chunk], counts[chunk]), order[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    # By the pigeonhole principle, two points in range match on all axes of at least one of these subgrids.
    subgrid_masks = [
        _axis_mask(shifts.tolist())
        for shifts in np.array_split(_SEGMENTS, max_distance + 1)
    ]
    for batch in filter(len, _rebatch_by_block(batches)):
        fingerprints, node_ids = np.unique(batch["fingerprint"], return_inverse=True)
        bits = fingerprints.view(np.uint64)
        is_visitor = np.array(batch["is_visitor"])
        points, block_ids, roots = (
            _to_grid_points_numpy(bits)[node_ids],
            _factorize(batch["meeting"]),
            np.arange(len(fingerprints)),
        )
        subgrid_cells = [
            _factorize(block_ids * len(batch) + _factorize(points & mask))
            for mask in subgrid_masks
        ]
        # A first pass over a few candidates per row connects most of a dense cluster. The second checks the rest.
        for max_candidates, cells in product(
            (FIRST_PARTNERS, len(batch)), subgrid_cells
        ):
            for left, right in _iter_candidate_pairs(
                cells, is_visitor, roots[node_ids], max_candidates
            ):
                in_range = np.flatnonzero(
                    np.bitwise_count(points[left] ^ points[right]) <= max_distance
                )
                a = node_ids[left[in_range]]
                b = node_ids[right[in_range]]
                roots = union_roots(
                    roots,
                    np.column_stack([a, b])[
                        np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
                    ],
                )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct values of the ``fingerprint`` column.

    Two fingerprints end up in the same connected component if and only if a chain of fingerprints links them with a
    Hamming distance of at most ``max_distance`` at each step.
    """
    if not 0 <= max_distance < 2 * len(_SEGMENTS):
        raise ValueError(
            f"the distance must be from 0 to {2 * len(_SEGMENTS) - 1} bits"
        )
    num_tasks = get_task_count(fingerprints_df.sparkSession)
    distinct_df = (
        fingerprints_df.select("fingerprint").distinct().repartition(num_tasks)
    )
    points, metrics = checkpoint_with_metrics(
        distinct_df.withColumn("point", _to_grid_point("fingerprint")),
        rows=F.count("*"),
    )
    blocks_df = _assign_comparison_blocks(points, max_distance).repartition(
        max(num_tasks, metrics["rows"] // POINTS_PER_TASK), "meeting"
    )
    # Use a total ordering so that a retried task produces the same spanning forest.
    sorted_df = blocks_df.sortWithinPartitions("meeting", "fingerprint")
    return sorted_df.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
    ).distinct()
