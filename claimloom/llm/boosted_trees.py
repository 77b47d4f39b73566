"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; ``min_leaf_weight`` is the minimum hessian sum."""

    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.25
    ridge: float = 1.0
    min_leaf_weight: float = 0.1
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample. Traversal is vectorized, one tree level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at the quantiles and widest gaps, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        counts.cumsum(), np.linspace(0, len(values), BINS - BINS // 8 - 1)
    )
    lower = np.union1d(
        quantiles[quantiles < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[: BINS // 8],
    )
    return np.pad(
        (distinct[lower] + distinct[lower + 1]) / 2,
        (0, BINS - len(lower)),
        constant_values=np.inf,
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)],
        np.uint8,
    )
    num_internal_nodes = (1 << params.depth) - 1
    rng = np.random.default_rng(params.seed)
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((params.trees, num_internal_nodes)),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    margins = np.full(len(labels), forest.bias)
    sample_indices = np.arange(len(labels))
    for tree in range(params.trees):
        predicted = _logistic(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        feature_subset = rng.permutation(len(bins))[
            : int(np.ceil(params.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in (1 << level for level in range(params.depth)):
            selected, split_bins = _find_best_splits(
                bins[feature_subset], nodes, num_nodes, gradients, hessians, params
            )
            features = feature_subset[selected]
            level_nodes = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree, level_nodes] = features
            forest.thresholds[tree, level_nodes] = edges[features, split_bins]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, num_internal_nodes + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * grad_sums / (hess_sums + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grads: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histograms = np.zeros((2, num_nodes, len(bins), BINS))
    node_offsets = nodes * BINS
    for feature, column in enumerate(bins):
        flat_indices = node_offsets + column
        for stat, values in enumerate((grads, hessians)):
            histograms[stat, :, feature] = np.bincount(
                flat_indices, values, num_nodes * BINS
            ).reshape(num_nodes, BINS)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    is_valid_split = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gains = (
        (score_node(left) + score_node(right) - score_node(parent)) * is_valid_split
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, BINS - 1)
