"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 100,
    depth: int = 4,
    num_bins: int = 64,
    learning_rate: float = 0.2,
    l2_reg: float = 0.1,
    feature_fraction: float = 0.25,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. With no samples, the model always predicts 0.5.

    Features are subsampled per tree with a fixed seed, so that the model does not overfit to a single feature that
    happens to separate a small training set.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (num_trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.int64),
        np.full(split_shape, np.inf),
        np.zeros((num_trees, 2**depth)),
    )
    if not len(labels):
        return model
    edges = np.stack([_compute_bin_edges(values, num_bins) for values in samples.T])
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margin = np.full(len(labels), prior)
    sample_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        feature_subset = rng.permutation(len(edges))[
            : math.ceil(feature_fraction * len(edges))
        ]
        probability = _sigmoid(margin)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            shape = (num_nodes, len(feature_subset), num_bins)
            best_index, split_bin = _find_best_splits(
                binned[:, feature_subset], node, shape, gradient, hessian, l2_reg
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature = (
                feature_subset[best_index]
            )
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[sample_indices, feature[node]] > split_bin[node])
        step = np.bincount(node, gradient, 2**depth) / (
            np.bincount(node, hessian, 2**depth) + l2_reg
        )
        model.leaves[tree] = -learning_rate * step
        margin += model.leaves[tree, node]
    return model


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between adjacent values. Most are quantile-based; uniform ones cover wide gaps."""
    uniform = np.linspace(values.min(), values.max(), num_bins // 4)
    cut_points = np.sort(
        np.append(
            uniform,
            np.quantile(values, np.linspace(0, 1, num_bins - len(uniform) + 2)[1:-1]),
        )
    )
    distinct = np.append(np.unique(values), np.inf)
    upper_indices = np.searchsorted(distinct, cut_points, side="right")
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    shape: tuple[int, ...],
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-child bin for each node in a level. The final bin means no split."""
    num_nodes, num_features, num_bins = shape
    indices = (
        (node[:, None] * num_features + np.arange(num_features)) * num_bins + binned
    ).ravel()
    left_gradient, left_hessian = (
        np.bincount(
            indices,
            np.repeat(weights, num_features),
            num_nodes * num_features * num_bins,
        )
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_gradient**2 / (left_hessian + l2_reg) + right_gradient**2 / (
        right_hessian + l2_reg
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), num_bins)
