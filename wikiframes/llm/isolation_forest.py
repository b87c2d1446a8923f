"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008). Outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


def average_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` samples."""
    return (
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else float(n == 2)
    )


@dataclass
class IsolationForest:
    """An array-backed forest with one row per tree. The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    Leaves above the maximum depth route every sample left, so all traversals take the same number of steps.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, samples: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random subset of ``samples``."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(samples))
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = (trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            average_path_length(sample_size),
        )
        for tree in range(trees):
            stack = [(1, 0, rng.choice(samples, sample_size, replace=False))]
            while stack:
                node, depth, subset = stack.pop()
                splittable_features = (
                    np.flatnonzero((subset != subset[:1]).any(axis=0))
                    if depth < max_depth
                    else ()
                )
                if not len(splittable_features):
                    leaf = (node << (max_depth - depth)) - (1 << max_depth)
                    forest.path_lengths[tree, leaf] = depth + average_path_length(
                        len(subset)
                    )
                    continue
                forest.features[tree, node] = feature = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                values = subset[:, feature]
                forest.splits[tree, node] = threshold = rng.uniform(
                    values.min(), values.max()
                )
                stack.append((2 * node, depth + 1, subset[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, subset[values > threshold]))
        return forest

    def anomaly_scores(self, samples: np.ndarray) -> np.ndarray:
        """Return a score per sample: near 1 for outliers (short paths) and 0.5 or less for inliers.

        All scores are 0.5 if the forest was fitted on fewer than two samples.
        """
        if not self.usual_length:
            return np.full(len(samples), 0.5)
        num_trees, num_leaves = self.path_lengths.shape
        tree_idx = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(samples, self.features[tree_idx, nodes], 1)
                > self.splits[tree_idx, nodes]
            )
        return 2 ** (
            -self.path_lengths[tree_idx, nodes - num_leaves].mean(axis=1)
            / self.usual_length
        )
