"""Histogram-based gradient-boosted decision trees with logistic loss.

Spark ML's trees run several jobs per tree and are scored row by row in the JVM. These are fitted
in one step on a bounded sample, and scored on arrays in the task that computed the features.
"""

from dataclasses import dataclass

import numpy as np

from farelake.llm.logistic import sigmoid

BINS = 32
LEAF_PENALTY = 1.0
# Rows with an absolute gradient below this threshold are randomly subsampled and reweighted.
GRADIENT_TOLERANCE = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees. Node `n` has children `2n` and `2n + 1`; root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        num_leaves = self.leaves.shape[1]
        values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        scores = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_starts + features[nodes]] > thresholds[nodes]
                )
            scores += leaves[nodes - num_leaves]
        return scores


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    feature_fraction: float = 0.6,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting, using a random subset of the features for each tree."""
    quantiles = np.arange(1, BINS) / BINS
    bin_edges = np.quantile(rows, quantiles, axis=0, method="lower").T
    # Ensure a split candidate even for a value that very few rows, or nearly all rows, exceed.
    bin_edges[:, 0] = rows.min(axis=0)
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)],
        np.uint8,
    )
    bin_edges = np.column_stack(
        [bin_edges, np.full(len(bin_edges), np.inf, bin_edges.dtype)]
    )

    rng = np.random.default_rng(0)
    scores = np.zeros(len(rows))
    trees = []
    for _ in range(num_trees):
        probs = sigmoid(scores)
        gradients = probs - labels
        sampling_probs = np.minimum(np.abs(gradients) / GRADIENT_TOLERANCE + 0.02, 1)
        sampled_rows = np.flatnonzero(rng.random(len(rows)) < sampling_probs)
        sampled_cols = rng.permutation(len(bin_edges))[
            : max(1, round(feature_fraction * len(bin_edges)))
        ]
        features, bins, leaves = _grow_tree(
            binned[sampled_cols][:, sampled_rows],
            (gradients / sampling_probs)[sampled_rows],
            (probs * (1 - probs) / sampling_probs)[sampled_rows],
            depth,
        )
        trees.append(
            (
                sampled_cols[features],
                bin_edges[sampled_cols[features], bins],
                learning_rate * leaves,
            )
        )
        scores += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(rows)
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)))


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split feature and last left bin of each internal node, and the leaf values."""
    features, bins = np.zeros((2, 1 << depth), np.intp)
    nodes = np.zeros(len(gradients), np.intp)
    for width in 1 << np.arange(depth):
        hist_indices = (
            (np.arange(len(binned))[:, None] + nodes * len(binned)) * BINS + binned
        ).ravel()
        shape = (width, len(binned), BINS)
        left_gradient, left_hessian = (
            np.bincount(hist_indices, np.tile(values, len(binned)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_gradient = left_gradient[..., -1:] - left_gradient
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_gradient**2 / (left_hessian + LEAF_PENALTY)
        gains += right_gradient**2 / (right_hessian + LEAF_PENALTY)
        feature, split_bin = np.divmod(gains.reshape(width, -1).argmax(axis=1), BINS)
        features[width : 2 * width], bins[width : 2 * width] = feature, split_bin
        nodes = 2 * nodes + (
            binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
    sums = [np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)]
    return features, bins, -sums[0] / (sums[1] + LEAF_PENALTY)
