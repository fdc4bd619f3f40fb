"""Gradient-boosted decision trees for two classes, on a bounded table of numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: node i of a tree leads to 2i + 1 or, if greater, 2i + 2."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Fit to rows x with labels y (0 or 1), by second-order steps on the log loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), *(np.zeros((trees, n), t) for n, t in ((2**depth - 1, int), (2**depth - 1, float), (2**depth, float))))
    score = np.full(len(y), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve, node = y - chance, chance * (1 - chance), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            model.thresholds[tree, first : first + width] = np.inf
            place = (node - first) * bins
            for feature, edge in enumerate(edges):
                cell = place + binned[:, feature]
                left = [np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve)]
                all_slope, all_curve = left[0][:, -1:], left[1][:, -1:]
                gain = left[0] ** 2 / (left[1] + ridge) + (all_slope - left[0]) ** 2 / (all_curve - left[1] + ridge) - all_slope**2 / (all_curve + ridge)
                if not len(edge):
                    continue
                at = gain[:, : len(edge)].argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                model.features[tree, first : first + width][better] = feature
                model.thresholds[tree, first : first + width][better] = edge[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.features[tree, node]] > model.thresholds[tree, node])
        leaf = node - (2**depth - 1)
        model.leaves[tree] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        score += model.leaves[tree][leaf]
    return model
