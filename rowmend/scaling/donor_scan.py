"""Find the nearest donors for a small set of receivers in a single scan, without shuffling the donors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def _to_matrix(rows: pa.Table | pa.RecordBatch, axes: Sequence[str]) -> np.ndarray:
    """Return a matrix with one row per axis and NaN for missing values."""
    return np.array([rows[axis].to_numpy(zero_copy_only=False) for axis in axes])


def _iter_donor_distances(
    receivers: np.ndarray, donor_values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each receiver's index and mean squared difference to every donor over their shared non-null axes (NaN if none)."""
    patterns, pattern_ids = np.unique(~np.isnan(receivers), axis=0, return_inverse=True)
    for pattern_id, pattern in enumerate(patterns):
        shared_counts = np.count_nonzero(~np.isnan(donor_values[pattern]), axis=0)
        shared_counts = np.where(shared_counts, shared_counts, np.nan)
        for receiver_idx in np.flatnonzero(pattern_ids == pattern_id):
            sq_diffs = (
                np.fmax((donor_values[axis] - receivers[receiver_idx, axis]) ** 2, 0)
                for axis in np.flatnonzero(pattern)
            )
            yield receiver_idx, sum(sq_diffs) / shared_counts


def scan_donors(
    receivers: pa.Table,
    targets: Sequence[int],
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest donors in ``batches`` for each receiver and each ``target`` axis it is missing.

    Donors have the receivers' columns plus ``donor_id``. Ties are broken by ascending ID, nulls first, and then by
    ascending ``donor_value``.
    """
    axes = receivers.column_names
    receiver_coords = _to_matrix(receivers, axes).T
    top_k = [
        {target: [] for target in targets if np.isnan(coords[target])}
        for coords in receiver_coords
    ]
    for donors in batches:
        values, ids = _to_matrix(donors, axes), donors["donor_id"].to_pylist()
        has_value = ~np.isnan(values)
        id_rank = pc.rank(
            donors["donor_id"], null_placement="at_start", tiebreaker="dense"
        ).to_numpy()
        for receiver_idx, distances in _iter_donor_distances(receiver_coords, values):
            for target, neighbours in top_k[receiver_idx].items():
                rows = np.flatnonzero(
                    (
                        distances
                        <= (neighbours[-1][0] if len(neighbours) == k else np.inf)
                    )
                    & has_value[target]
                )
                if len(rows) > k:
                    rows = rows[
                        distances[rows] <= np.partition(distances[rows], k - 1)[k - 1]
                    ]
                    rows = rows[
                        np.lexsort(
                            (values[target, rows], id_rank[rows], distances[rows])
                        )[:k]
                    ]
                candidates = [
                    (
                        distances[row],
                        ids[row] is not None,
                        ids[row],
                        values[target, row],
                    )
                    for row in rows
                ]
                neighbours[:] = sorted(neighbours + candidates)[:k]
    matches = [
        (receiver_idx, target, *match)
        for receiver_idx, by_target in enumerate(top_k)
        for target in by_target
        for match in by_target[target]
    ]
    if matches:
        receiver_idx, target, distances, _, ids, values = map(list, zip(*matches))
        receiver_columns = {
            axis: receivers[axis].take(receiver_idx).combine_chunks() for axis in axes
        }
        donor_columns = {
            "donor_id": pa.array(ids, donors["donor_id"].type),
            "donor_value": values,
        }
        yield pa.record_batch(
            receiver_columns | donor_columns | {"target": target, "nearness": distances}
        )
