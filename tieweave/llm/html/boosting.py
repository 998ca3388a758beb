"""Gradient-boosted trees for binary classification, small enough to serialize with a task and score pages locally."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tieweave.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 2.0
_ROWS_PER_TREE = 12_000
_FEATURE_FRACTION = 0.6


class Tree(NamedTuple):
    """A complete binary tree in heap order: node ``n`` has the children ``2n`` and ``2n + 1``, and 1 is the root."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        rows = np.arange(feature_matrix.shape[1])
        nodes = np.ones_like(rows)
        offsets = self.features * len(rows)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                feature_matrix.take(offsets.take(nodes) + rows)
                > self.thresholds.take(nodes)
            )
        return self.leaves.take(nodes - len(self.leaves))


class BoostedTrees(NamedTuple):
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on log loss, with feature subsampling and gradient-based row sampling per tree."""
        rng = np.random.default_rng(0)
        bin_edges = np.array([_compute_bin_edges(values) for values in feature_matrix])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)],
            np.uint8,
        )
        trees, logits = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = sigmoid(logits)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            sample_probs = np.clip(
                np.abs(gradients) * _ROWS_PER_TREE / (np.abs(gradients).sum() + 1),
                1e-3,
                1,
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            feature_ids = rng.permutation(len(feature_matrix))[
                : max(int(_FEATURE_FRACTION * len(feature_matrix)), 1)
            ]
            split_features, split_bins, leaves = _grow_tree(
                binned[np.ix_(feature_ids, rows)],
                (gradients / sample_probs)[rows],
                (hessians / sample_probs)[rows],
                depth,
            )
            trees.append(
                Tree(
                    feature_ids[split_features],
                    bin_edges[feature_ids[split_features], split_bins],
                    learning_rate * leaves,
                )
            )
            logits += trees[-1].predict(feature_matrix)
        return cls(trees)

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for a matrix with one row per feature."""
        return sum(tree.predict(feature_matrix) for tree in self.trees)


def _compute_bin_edges(feature: np.ndarray) -> np.ndarray:
    """Return upper bin edges from the quantiles of all values and, to cover rare values, of the distinct values."""
    quantiles = np.linspace(0, 1, _BINS // 2)
    return np.sort(
        [
            np.quantile(values, quantiles, method="lower")
            for values in (feature, np.unique(feature))
        ],
        axis=None,
    )


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise from histograms. If no split improves a node, all its rows go to one child."""
    split_features = np.zeros(2**depth, np.int64)
    split_bins = np.zeros(2**depth, np.int64)
    bin_indices = binned + np.arange(len(binned))[:, None] * _BINS
    rows = np.arange(len(gradients))
    nodes = np.ones_like(rows)
    for width in 2 ** np.arange(depth):
        histogram_indices = (
            (nodes - width) * len(binned) * _BINS + bin_indices
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                histogram_indices,
                np.tile(values, len(binned)),
                width * len(binned) * _BINS,
            )
            .reshape(width, -1, _BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_grad_sum = grad_sum[..., -1:] - grad_sum
        right_hess_sum = hess_sum[..., -1:] - hess_sum
        gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + right_grad_sum**2 / (
            right_hess_sum + _L2_PENALTY
        )
        level = slice(width, 2 * width)
        split_features[level], split_bins[level] = np.divmod(
            gain.reshape(width, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (binned[split_features[nodes], rows] > split_bins[nodes])
    grad_sum, hess_sum = (
        np.bincount(nodes - 2**depth, values, 2**depth)
        for values in (gradients, hessians)
    )
    return split_features, split_bins, -grad_sum / (hess_sum + _L2_PENALTY)
