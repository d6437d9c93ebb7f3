"""Gradient-boosted trees on binned features, for two classes."""

from __future__ import annotations

import numpy as np

BINS = 32


def _edges(column: np.ndarray) -> np.ndarray:
    """Upper ends of a feature's bins: its values if they are few, else quantiles."""
    values = np.unique(column)
    if len(values) > BINS:
        values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:], method="higher"))
    return values[:-1]


class BoostedTrees:
    """Complete binary trees of fixed depth; ``probability`` is that of class 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
                 ridge: float = 2.0):
        self.edges = [_edges(c) for c in x.T]
        self.depth, self.trees = depth, []
        self.base = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        binned, total = self._bin(x), np.full(len(y), self.base)
        self.varying = np.flatnonzero(binned.min(axis=0) < binned.max(axis=0))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(binned, y - p, p * (1 - p), ridge)
            tree = *tree[:2], tree[2] * rate
            self.trees.append(tree)
            total += self._leaf_values(binned, tree)

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)])

    def _grow(self, binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, ridge: float):
        """One tree, level by level: per node the feature and highest bin that go left, and leaf values."""
        features, cuts = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, BINS)
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            n = 2 ** level
            gain = np.zeros((n, binned.shape[1], BINS))
            for f in self.varying:
                cell = node * BINS + binned[:, f]
                g = np.bincount(cell, slope, n * BINS).reshape(n, BINS).cumsum(axis=1)
                h = np.bincount(cell, bend, n * BINS).reshape(n, BINS).cumsum(axis=1)
                whole, weight = g[:, -1:], h[:, -1:]
                gain[:, f] = g ** 2 / (h + ridge) + (whole - g) ** 2 / (weight - h + ridge) - whole ** 2 / (weight + ridge)
            best = gain.reshape(n, -1).argmax(axis=1)
            at = slice(n - 1, 2 * n - 1)
            features[at], cuts[at] = np.divmod(best, BINS)
            own = node + n - 1
            node = 2 * node + (binned[np.arange(len(binned)), features[own]] > cuts[own])
        g, h = (np.bincount(node, v, 2 ** self.depth) for v in (slope, bend))
        return features, cuts, g / (h + ridge)

    def _leaf_values(self, binned: np.ndarray, tree: tuple) -> np.ndarray:
        features, cuts, values = tree
        node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for level in range(self.depth):
            own = node + 2 ** level - 1
            node = 2 * node + (binned[rows, features[own]] > cuts[own])
        return values[node]

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned = self._bin(x)
        return 1 / (1 + np.exp(-self.base - sum(self._leaf_values(binned, t) for t in self.trees)))
