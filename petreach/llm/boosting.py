"""Gradient-boosted trees for small tables of small whole numbers."""

from __future__ import annotations

import numpy as np

_BINS = 64


class BoostedTrees:
    """Trees of equal depth, fitted one by one to what those before left over (logistic loss).

    Features are whole numbers from 0 to 63.
    """

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, least: float = 2.0):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self.features = np.zeros((trees, 2**depth - 1), np.int64)
        self.cuts = np.full((trees, 2**depth - 1), _BINS, np.int64)
        self.leaves = np.zeros((trees, 2**depth))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        total = np.zeros(len(rows))
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                for feature in range(rows.shape[1]):
                    at = node * _BINS + rows[:, feature]
                    g, h = (np.bincount(at, x, width * _BINS).reshape(width, _BINS).cumsum(axis=1) for x in (slope, bend))
                    left, right = g**2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                    gain = np.where((h >= self.least) & (h[:, -1:] - h >= self.least), left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1), 0)
                    cut = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), cut] > best)
                    best[better] = gain[better, cut[better]]
                    self.features[tree, first + better], self.cuts[tree, first + better] = feature, cut[better]
                node = self._below(tree, first, node, rows)
            size = 2**self.depth
            self.leaves[tree] = self.rate * np.bincount(node, slope, size) / (np.bincount(node, bend, size) + 1)
            total += self.leaves[tree][node]
        return self

    def _below(self, tree: int, first: int, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
        own = first + node
        return node * 2 + (rows[np.arange(len(rows)), self.features[tree, own]] > self.cuts[tree, own])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.zeros(len(rows))
        for tree in range(self.trees):
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                node = self._below(tree, 2**level - 1, node, rows)
            total += self.leaves[tree][node]
        return 1 / (1 + np.exp(-total))
