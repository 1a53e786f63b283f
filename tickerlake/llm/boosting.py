"""Gradient-boosted trees for two classes, and isotonic calibration of their margins."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth over binned features, fitted to the logistic loss."""

    def __init__(self, depth: int = 3, trees: int = 80, rate: float = 0.2, penalty: float = 1.0):
        self.depth, self.n_trees, self.rate, self.penalty = depth, trees, rate, penalty
        self.base, self.cuts, self.trees = 0.0, np.zeros((0, BINS - 1)), []

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, f, side="left") for c, f in zip(self.cuts, features.T, strict=True)], axis=1)

    def fit(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> BoostedTrees:
        # Half of the cuts are where rows lie, half where distinct values do:
        # most rates are zero for most texts.
        at = np.linspace(0, 1, BINS // 2 + 2)[1:-1]
        self.cuts = np.stack(
            [np.sort(np.concatenate([np.quantile(f, at)[1:], np.quantile(np.unique(f), at)])) for f in features.T]
        )
        bins, n_features = self._bins(features), features.shape[1]
        cells = bins + np.arange(n_features) * BINS
        share = np.clip((weights @ labels) / weights.sum(), 1e-6, 1 - 1e-6)
        self.base = float(np.log(share / (1 - share)))
        margins = np.full(len(labels), self.base)
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-margins))
            slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            splits = np.zeros((2**self.depth - 1, 2), np.int64)
            for level in range(self.depth):
                first, nodes = 2**level - 1, 2**level
                keys = ((node - first)[:, None] * n_features * BINS + cells).ravel()
                sums = [
                    np.bincount(keys, np.repeat(x, n_features), nodes * n_features * BINS)
                    .reshape(nodes, n_features, BINS)
                    .cumsum(axis=2)
                    for x in (slope, bend)
                ]
                left, total = [s[:, :, :-1] for s in sums], [s[:, :, -1:] for s in sums]
                gain = left[0] ** 2 / (left[1] + self.penalty) + (total[0] - left[0]) ** 2 / (
                    total[1] - left[1] + self.penalty
                )
                best = gain.reshape(nodes, -1).argmax(axis=1)
                splits[first : first + nodes] = np.stack([best // (BINS - 1), best % (BINS - 1)], axis=1)
                feature, cut = splits[node].T
                node = 2 * node + 1 + (bins[np.arange(len(node)), feature] > cut)
            leaf = node - (2**self.depth - 1)
            values = np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, bend, 2**self.depth) + self.penalty)
            margins += self.rate * values[leaf]
            self.trees.append((splits, self.rate * values))
        return self

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        out = np.full(len(features), self.base)
        if not self.trees:
            return out
        bins, rows = self._bins(features), np.arange(len(features))
        for splits, values in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                feature, cut = splits[node].T
                node = 2 * node + 1 + (bins[rows, feature] > cut)
            out += values[node - (2**self.depth - 1)]
        return out


class IsotonicScale:
    """The non-decreasing map from margins to shares of label 1 that fits best."""

    def __init__(self, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        order = np.argsort(margins, kind="stable")
        blocks: list[list[float]] = []  # weighted labels, weight, first and last margin
        for m, y, w in zip(margins[order].tolist(), labels[order].tolist(), weights[order].tolist(), strict=True):
            blocks.append([w * y, w, m, m])
            while len(blocks) > 1 and (
                blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]
            ):
                y_, w_, _, last = blocks.pop()
                blocks[-1] = [blocks[-1][0] + y_, blocks[-1][1] + w_, blocks[-1][2], last]
        self.at = np.array([x for b in blocks for x in b[2:]])
        self.shares = np.repeat([b[0] / b[1] for b in blocks], 2)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.at, self.shares)
