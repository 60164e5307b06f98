"""Gradient-boosted decision trees for small binary problems, on arrays."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth over binned features; predicts log-odds.

    Every tree is stored as a full binary tree: node ``i`` has the children
    ``2i + 1`` and ``2i + 2``.
    """

    def __init__(self, depth: int = 4, trees: int = 40, rate: float = 0.3, bins: int = 32, penalty: float = 1.0):
        self.depth, self.trees, self.rate, self.bins, self.penalty = depth, trees, rate, bins, penalty
        self.base, self.cuts, self.grown = 0.0, [], []

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows ``x`` and labels ``y`` (0 or 1) by Newton steps on the log loss."""
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, steps)) for column in x.T]
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        binned, odds = self._binned(x), np.full(len(y), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-odds))
            tree, leaf = self._grow(binned, chance - y, chance * (1 - chance))
            self.grown.append(tree)
            odds += tree[2][leaf]
        return self

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, self.bins)
        value, node = np.zeros(2 * inner + 1), np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            low, count = 2**level - 1, 2**level
            place = node - low
            best = np.full(count, 1e-6)
            sums = [np.bincount(place, v, count) for v in (slope, curve)]
            for j in range(binned.shape[1]):
                key = place * (self.bins + 1) + binned[:, j]
                g, h = (np.bincount(key, v, count * (self.bins + 1)).reshape(count, -1).cumsum(1) for v in (slope, curve))
                right_g, right_h = sums[0][:, None] - g, sums[1][:, None] - h
                gain = g**2 / (h + self.penalty) + right_g**2 / (right_h + self.penalty)
                gain -= (sums[0] ** 2 / (sums[1] + self.penalty))[:, None]
                at = gain.argmax(1)
                better = gain[np.arange(count), at] > best
                best[better] = gain[np.arange(count), at][better]
                feature[low:low + count][better] = j
                cut[low:low + count][better] = at[better]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        g, h = (np.bincount(node, v, 2 * inner + 1) for v in (slope, curve))
        value = -self.rate * g / (h + self.penalty)
        return (feature, cut, value), node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for rows ``x``."""
        binned, rows = self._binned(x), np.arange(len(x))
        odds = np.full(len(x), self.base)
        for feature, cut, value in self.grown:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            odds += value[node]
        return odds
