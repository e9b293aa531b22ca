"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, num_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. Node 1 is the root; node n has children 2n and 2n + 1.

    A node that is not split sends every row left, so that all paths end on the last level.
    ``paths`` holds the leaf path lengths, normalized by the expected path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own subsample of ``rows_per_tree`` rows. With fewer than two rows, all scores are 0.5."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        height = math.ceil(math.log2(max(rows_per_tree, 1)))
        shape = (num_trees, 2**height)
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape))
        normalizer = expected_path_length(rows_per_tree)

        def split_node(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
            low, high = rows.min(axis=0), rows.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == height or not len(splittable_features):
                forest.paths[tree, (node << height - depth) - shape[1]] = (
                    depth + expected_path_length(len(rows))
                ) / normalizer
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            above_threshold = rows[:, feature] > threshold
            split_node(tree, 2 * node, depth + 1, rows[~above_threshold])
            split_node(tree, 2 * node + 1, depth + 1, rows[above_threshold])

        for tree in range(num_trees if height else 0):
            split_node(
                tree,
                1,
                0,
                sample[rng.choice(len(sample), rows_per_tree, replace=False)],
            )
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1; inliers score 0.5 or less."""
        num_leaves = self.paths.shape[1]
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total_path_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.paths, strict=True
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** -(total_path_length / len(self.paths))
