"""Histogram-based gradient-boosted trees for binary classification, stored as three flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05
_FEATURE_FRACTION = 0.6


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree, in heap order: node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its `feature` value exceeds the node's `threshold`, which is infinite for unsplit nodes.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    prior: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_internal_nodes = self.feature.shape
        row = np.arange(len(features))[:, None]
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return self.prior + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, for labels in [0, 1]. With no rows, every margin is 0."""
    edges = np.array([_compute_bin_edges(values) for values in features.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T)], np.uint8
    )
    model = BoostedTrees(
        feature=np.zeros((trees, 2**depth - 1), np.intp),
        threshold=np.zeros((trees, 2**depth - 1)),
        leaf_value=np.zeros((trees, 2**depth)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    margins = np.full(len(labels), model.prior)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probs = logistic(margins)
        residual, hessian = labels - probs, probs * (1 - probs)
        # Subsample features per tree so that no single feature dominates.
        sampled_features = rng.permutation(len(bins))[
            : int(np.ceil(_FEATURE_FRACTION * len(bins)))
        ]
        node = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            best_idx, last_left_bin = _find_best_splits(
                bins[sampled_features], node, n_nodes, residual, hessian
            )
            feature = sampled_features[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[tree, level], model.threshold[tree, level] = (
                feature,
                edges[feature, last_left_bin],
            )
            node = 2 * node + (bins[feature[node], rows] > last_left_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, values, 2**depth) for values in (residual, hessian)
        )
        model.leaf_value[tree] = (
            learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        )
        margins += model.leaf_value[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin: the midpoints between adjacent quantiles, padded with infinity."""
    quantiles = np.unique(values)
    if len(quantiles) > _BINS:
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
        )
    edges = (quantiles[:-1].astype(float) + quantiles[1:]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. Nodes with insufficient gain send all bins left."""
    node_offset = node * _BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_offset + row, values, n_nodes * _BINS).reshape(
                n_nodes, _BINS
            )
            for row in bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    left_res = build_cumulative_histograms(residual)
    left_hess = build_cumulative_histograms(hessian)
    total_res = left_res[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        score(left_res, left_hess)
        + score(total_res - left_res, total_hess - left_hess)
        - score(total_res, total_hess)
    )
    gains = gains.reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > _MIN_SPLIT_GAIN, gains.argmax(axis=1), _BINS - 1),
        _BINS,
    )
