"""Histogram gradient-boosted trees for two classes, in numpy.

Columns are cut into at most 64 bins, and a level of a tree is found from sums of
gradients per node, column and bin.  Trees have one depth, so a forest is three
arrays, and many rows walk all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Node k of a tree has children 2k + 1 (value at most the threshold) and 2k + 2; leaves follow the nodes."""

    column: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.leaf)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(self.leaf)), np.int64)
        inner = self.column.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.column[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(1)))


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 80, depth: int = 4,
        rate: float = 0.15, ridge: float = 5.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss; without rows of both classes the forest knows only their share."""
    share = (weights @ labels + 0.5) / (weights.sum() + 1)
    start = float(np.log(share / (1 - share)))
    inner, (n, width) = (1 << depth) - 1, rows.shape
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return forest
    weights = weights / weights.mean()
    edges = np.full((width, BINS), np.inf)
    for c in range(width):
        cuts = np.unique(np.quantile(rows[:, c], np.linspace(0, 1, BINS)[1:-1]))
        edges[c, :len(cuts)] = cuts
    bins = np.stack([np.searchsorted(edges[c], rows[:, c]) for c in range(width)], 1) + np.arange(width) * BINS
    score = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weights * (p - labels), weights * p * (1 - p)
        node, first = np.zeros(n, np.int64), 0
        for level in range(depth):
            cells = ((node - first)[:, None] * width * BINS + bins).ravel()
            shape = (1 << level, width, BINS)
            g, h = (np.bincount(cells, np.repeat(v, width), np.prod(shape)).reshape(shape).cumsum(2) for v in (slope, curve))
            whole_g, whole_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + ridge) + (whole_g - g)**2 / (whole_h - h + ridge) - whole_g**2 / (whole_h + ridge)
            best = gain.reshape(1 << level, -1).argmax(1)
            own = np.arange(first, 2 * first + 1)
            forest.column[t, own] = best // BINS
            forest.threshold[t, own] = np.where(gain.reshape(1 << level, -1).max(1) > 1e-9, edges[best // BINS, best % BINS], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), forest.column[t, node]] > forest.threshold[t, node])
            first = 2 * first + 1
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        forest.leaf[t] = -rate * g / (h + ridge)
        score += forest.leaf[t, node - inner]
    return forest
