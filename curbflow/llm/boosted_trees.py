"""Gradient-boosted decision trees for two classes, small enough to fit on one machine."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete trees of equal depth over binned features, fitted with logistic loss."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, step: float = 0.3, least_weight: float = 1.0):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in features.T]
        binned = self._bins(features)
        self.split_feature = np.zeros((trees, 2 ** depth - 1), np.int64)
        self.split_bin = np.full((trees, 2 ** depth - 1), BINS)
        self.leaf_value = np.zeros((trees, 2 ** depth))
        self.depth, logits = depth, np.zeros(len(labels))
        for t in range(trees):
            chance = 1 / (1 + np.exp(-logits))
            slope, weight = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            for level in range(depth):
                width, first = 2 ** level, 2 ** level - 1
                cell = (node[:, None] * features.shape[1] + np.arange(features.shape[1])) * BINS + binned
                shape = (width, features.shape[1], BINS)
                total = [np.bincount(cell.ravel(), np.repeat(v, features.shape[1]), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (slope, weight)]
                (left_s, left_w), (all_s, all_w) = total, (total[0][:, :, -1:], total[1][:, :, -1:])
                gain = left_s ** 2 / (left_w + 1) + (all_s - left_s) ** 2 / (all_w - left_w + 1) - all_s ** 2 / (all_w + 1)
                gain[(left_w < least_weight) | (all_w - left_w < least_weight)] = 0
                best = gain.reshape(width, -1).argmax(axis=1)
                useful = gain.reshape(width, -1).max(axis=1) > 1e-6
                self.split_feature[t, first:first + width] = best // BINS
                self.split_bin[t, first:first + width] = np.where(useful, best % BINS, BINS)
                node = self._descend(t, first, node, binned)
            self.leaf_value[t] = step * np.bincount(node, slope, 2 ** depth) / (np.bincount(node, weight, 2 ** depth) + 1)
            logits += self.leaf_value[t][node]

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, features.T, strict=True)], axis=1)

    def _descend(self, tree: int, first: int, node: np.ndarray, binned: np.ndarray) -> np.ndarray:
        at = first + node
        return 2 * node + (binned[np.arange(len(node)), self.split_feature[tree][at]] > self.split_bin[tree][at])

    def logits(self, features: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row."""
        binned, total = self._bins(features), np.zeros(len(features))
        for t in range(len(self.leaf_value)):
            node = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                node = self._descend(t, 2 ** level - 1, node, binned)
            total += self.leaf_value[t][node]
        return total
