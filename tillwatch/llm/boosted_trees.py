"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 128
_L2_PENALTY = 1.0
_MIN_LEAF_WEIGHT = 0.5
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal ``depth``, stored contiguously. Node n of a tree has children 2n + 1 and 2n + 2.

    A row goes right when its ``feature`` exceeds the ``threshold``. The leaf's ``value`` is added to the log-odds.
    """

    depth: int
    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability. Traversal is vectorized over rows and trees, level by level."""
        roots = np.arange(0, len(self.value), (2 << self.depth) - 1)
        nodes = np.zeros((len(features), len(roots)), np.int64)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature[roots + nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.threshold[roots + nodes])
        return _logistic(self.prior + self.value[roots + nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int,
    depth: int,
    learning_rate: float,
) -> Forest:
    """Fit boosted trees with logistic loss. If either class is missing, no trees are fitted and every row scores 0.5.

    ``constraints`` sets the score's monotonicity in each feature: 1 non-decreasing, -1 non-increasing, 0 unconstrained.
    """
    if labels.all() or not labels.any():
        return Forest(depth, 0.0, np.empty(0, np.int64), np.empty(0), np.empty(0))

    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T, strict=True)
        ]
    )
    prior = float(np.log(labels.mean() / (1 - labels.mean())))
    log_odds = np.full(len(features), prior)
    fitted_trees = []
    for _ in range(trees):
        probs = _logistic(log_odds)
        split_features, split_bins, values, leaves = _grow_tree(
            bins, probs - labels, probs * (1 - probs), np.array(constraints), depth
        )
        values *= learning_rate
        log_odds += values[leaves]
        split_pad = (0, len(values))
        leaf_pad = (len(split_features), 0)
        fitted_trees.append(
            (
                np.pad(split_features, split_pad),
                np.pad(edges[split_features, split_bins], split_pad),
                np.pad(values, leaf_pad),
            )
        )
    return Forest(depth, prior, *map(np.concatenate, zip(*fitted_trees, strict=True)))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, combining quantiles for dense regions with equal-width steps for sparse ones."""
    fractions = np.linspace(0, 1, _BINS // 2, endpoint=False)[1:]
    edges = np.unique(
        [np.quantile(values, fractions), values.min() + np.ptp(values) * fractions]
    )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level and return its split features, split bins, leaf values and each row's leaf index.

    A split bin is the last bin sent left. A split on a constrained feature must have child values that satisfy the
    constraint, and their midpoint then bounds all descendant leaves. A node with too little gain sends every row left.
    """
    nodes, lower, upper = (
        np.zeros(len(gradient), np.int64),
        np.array([-np.inf]),
        np.array([np.inf]),
    )
    split_features, split_bins = [], []
    for _ in range(depth):
        # Sum the gradients and hessians by feature, split bin and node.
        hist_indices = bins * len(lower) + nodes
        histograms = [
            [np.bincount(idx, stat, _BINS * len(lower)) for idx in hist_indices]
            for stat in (gradient, hessian)
        ]
        left_sums = np.reshape(histograms, (2, len(bins), _BINS, len(lower))).cumsum(
            axis=2
        )
        totals = left_sums[:, :, -1:]
        (left, left_loss), (right, right_loss) = _solve_leaf(
            *left_sums, lower, upper
        ), _solve_leaf(*(totals - left_sums), lower, upper)
        is_valid = constraints[:, None, None] * (right - left) >= 0
        is_valid &= (
            np.minimum(left_sums[1], totals[1] - left_sums[1]) >= _MIN_LEAF_WEIGHT
        )
        gains = np.where(
            is_valid, _solve_leaf(*totals, lower, upper)[1] - left_loss - right_loss, 0
        ).reshape(-1, len(lower))

        feature, split_bin = np.divmod(gains.argmax(axis=0), _BINS)
        is_split = gains.max(axis=0) > _MIN_GAIN
        midpoint = ((left + right) / 2)[feature, split_bin, np.arange(len(lower))]
        constraint = constraints[feature] * is_split
        lower = np.where(
            constraint[:, None] == [-1, 1], midpoint[:, None], lower[:, None]
        ).ravel()
        upper = np.where(
            constraint[:, None] == [1, -1], midpoint[:, None], upper[:, None]
        ).ravel()
        split_bin = np.where(is_split, split_bin, _BINS - 1)
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        split_features.append(feature)
        split_bins.append(split_bin)

    values, _ = _solve_leaf(
        np.bincount(nodes, gradient, len(lower)),
        np.bincount(nodes, hessian, len(lower)),
        lower,
        upper,
    )
    return np.concatenate(split_features), np.concatenate(split_bins), values, nodes


def _solve_leaf(
    gradient: np.ndarray, hessian: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the optimal bounded leaf value for the gradient and hessian sums, and the resulting change in loss."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), lower, upper)
    return value, gradient * value + (hessian + _L2_PENALTY) * value**2 / 2
