"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are trained by
cyclic boosting: each is updated in turn with a small step from a shallow tree that splits only on its own features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Main effects are boosted for ``cycles`` rounds, then the top ``pairs`` on coarser bins."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 80
    learning_rate: float = 0.02
    leaf_penalty: float = 0.02


@dataclass
class Term:
    """A lookup ``table`` of log odds for one or two ``features``, binned by their upper ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = [all_edges[feature] for feature in features]
        return cls(
            features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(axis_edges, X[:, feature])
            for feature, axis_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(
        self, cell_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return the gradient and Hessian histograms, summed per table cell."""
        return np.array(
            [
                np.bincount(cell_indices, weights, self.table.size).reshape(
                    self.table.shape
                )
                for weights in derivatives
            ]
        )


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(X)) for term in self.terms),
            np.full(len(X), self.intercept),
        )

    def probability(self, X: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(X))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of the log likelihood."""
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges between adjacent values: at quantiles, and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    )
    splits = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    )
    splits = splits[splits < len(distinct) - 1]
    return (distinct[splits] + distinct[splits + 1]) / 2


def _split_gains(histogram: np.ndarray, penalty: float) -> np.ndarray:
    """Return the gain from splitting the last axis after each bin. The first axis holds gradients and Hessians."""
    left_sums = histogram.cumsum(axis=-1)
    return sum(
        grad**2 / (hess + penalty)
        for grad, hess in (left_sums, left_sums[..., -1:] - left_sums)
    )


def _best_pair_tree(
    histogram: np.ndarray, penalty: float
) -> tuple[float, list[tuple[slice, ...]]]:
    """Return the gain and leaves of the best tree that splits on one axis, then splits each child on the other.

    The three splits are chosen jointly because the root split alone has no gain for a pure interaction.
    """
    trees = []
    for axis_order in (1, -1):
        left_sums = (histogram if axis_order == 1 else histogram.swapaxes(1, 2)).cumsum(
            axis=1
        )
        gains = np.array(
            [
                _split_gains(side, penalty)
                for side in (left_sums, left_sums[:, -1:] - left_sums)
            ]
        )
        root_split = gains.max(axis=2).sum(axis=0).argmax()
        children = zip(_split_slices(root_split), gains[:, root_split].argmax(axis=1))
        leaves = [
            (child, leaf)[::axis_order]
            for child, child_split in children
            for leaf in _split_slices(child_split)
        ]
        trees.append((gains[:, root_split].max(axis=1).sum(), leaves))
    return max(trees, key=lambda tree: tree[0])


def _split_slices(
    split: int, start: int = 0, stop: int | None = None
) -> tuple[slice, slice]:
    return slice(start, start + split + 1), slice(start + split + 1, stop)


def _find_tree_leaves(histogram: np.ndarray, penalty: float) -> list[tuple[slice, ...]]:
    """Fit a depth-two tree and return the table slices covered by each leaf."""
    if histogram.ndim == 3:
        return _best_pair_tree(histogram, penalty)[1]
    leaves = [slice(0, histogram.shape[1])]
    for _ in range(2):
        non_empty = [leaf for leaf in leaves if leaf.start < leaf.stop]
        splits = [
            _split_gains(histogram[:, leaf], penalty).argmax() for leaf in non_empty
        ]
        leaves = [
            child
            for leaf, split in zip(non_empty, splits)
            for child in _split_slices(split, leaf.start, leaf.stop)
        ]
    return [(leaf,) for leaf in leaves]


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    X: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams,
) -> None:
    log_odds = model.log_odds(X)
    indices_by_term = [term.cells(X) for term in terms]
    for _ in range(params.cycles):
        for term, cell_indices in zip(terms, indices_by_term):
            histogram, step = term.totals(
                cell_indices, _gradients_and_hessians(labels, log_odds)
            ), np.zeros_like(term.table)
            for leaf in _find_tree_leaves(histogram, params.leaf_penalty):
                grad, hess = (totals[leaf].sum() for totals in histogram)
                step[leaf] = params.learning_rate * grad / (hess + params.leaf_penalty)
            term.table += step
            log_odds += step.take(cell_indices)
    model.terms += terms


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a binary classifier on a feature matrix and 0/1 labels. With no training rows, it always predicts 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    if not len(labels):
        return model
    features = range(X.shape[1])
    fine_edges, coarse_edges = (
        [_compute_bin_edges(feature, bins) for feature in X.T]
        for bins in (params.bins, params.pair_bins)
    )
    _boost(
        model,
        [Term.flat((feature,), fine_edges) for feature in features],
        X,
        labels,
        params,
    )
    derivatives = _gradients_and_hessians(labels, model.log_odds(X))
    pairs = [Term.flat(pair, coarse_edges) for pair in combinations(features, 2)]
    pairs.sort(
        key=lambda pair: -_best_pair_tree(
            pair.totals(pair.cells(X), derivatives), params.leaf_penalty
        )[0]
    )
    _boost(model, pairs[: params.pairs], X, labels, params)
    return model
