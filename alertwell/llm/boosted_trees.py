"""Gradient-boosted trees for a yes or no on small tables of numbers."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of fixed-depth trees over quantile bins.

    A tree is a heap of splits: node ``i`` sends a row to ``2i + 1`` if the
    feature is at most the node's limit, else to ``2i + 2``.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.25, bins: int = 24, smoothing: float = 2.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        limits = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(limits, x.T)], axis=1)
        inner = 2**self.depth - 1
        self.feature = np.zeros((self.trees, inner), dtype=np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.value = np.zeros((self.trees, inner + 1))
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        score = np.full(len(y), self.start)
        width = self.bins + 1
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), dtype=np.int64)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                gains = np.zeros((count, x.shape[1], width))
                for f in range(x.shape[1]):
                    cell = (node - first) * width + binned[:, f]
                    g, h = (np.bincount(cell, w, count * width).reshape(count, width) for w in (slope, curve))
                    left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
                    all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                    gains[:, f] = left_g**2 / (left_h + self.smoothing) + (all_g - left_g) ** 2 / (all_h - left_h + self.smoothing) - all_g**2 / (all_h + self.smoothing)
                    gains[:, f, len(limits[f]) :] = 0
                best = gains.reshape(count, -1).argmax(axis=1)
                for k, (f, cut) in enumerate(zip(best // width, best % width)):
                    if gains[k, f, cut] > 1e-9:
                        self.feature[tree, first + k], self.limit[tree, first + k] = f, limits[f][cut]
                node = self._next(tree, node, x)
            leaf = node - inner
            g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
            self.value[tree] = self.rate * g / (h + self.smoothing)
            score += self.value[tree][leaf]
        return self

    def _next(self, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        right = x[np.arange(len(x)), self.feature[tree][node]] > self.limit[tree][node]
        return 2 * node + 1 + right

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for tree in range(self.trees):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = self._next(tree, node, x)
            score += self.value[tree][node - len(self.feature[tree])]
        return score
