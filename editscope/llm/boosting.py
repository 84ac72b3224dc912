"""Histogram gradient-boosted trees for yes-or-no labels, small enough to read and ship.

Trees are complete binary trees stored in flat arrays, so a whole batch of rows walks one level
of all of a tree's branches at a time, without any Python work per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node k of a tree has the children 2k + 1 (value <= limit) and 2k + 2."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.features.shape[1]
        depth = inner.bit_length()
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def _splits(hist: np.ndarray, smooth: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best feature and bin of each node, and what the split gains; hist: node, feature, bin, (gradient, weight)."""
    left = np.cumsum(hist, axis=2)
    right = left[:, :, -1:] - left
    worth = lambda x: x[..., 0] ** 2 / (x[..., 1] + smooth)
    gain = worth(left) + worth(right) - worth(left[:, :, -1:])
    gain[(left[..., 1] < least) | (right[..., 1] < least)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    return best // gain.shape[2], best % gain.shape[2], flat[np.arange(len(flat)), best]


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smooth: float = 1.0,
        least: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss; without rows, or with one label only, scores lean to the prior."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = (1 << depth) - 1, rows.shape[1]
    out = Trees(base, np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows) or labels.min() == labels.max():
        return out
    cuts = [np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            place = (((node - first) * width)[:, None] + np.arange(width)) * bins + binned
            hist = np.stack([np.bincount(place.ravel(), np.repeat(v, width), count * width * bins) for v in (gradient, weight)], axis=-1)
            feature, cut, gain = _splits(hist.reshape(count, width, bins, 2), smooth, least)
            here = slice(first, first + count)
            # Where no split helps, all rows go left.
            out.features[t, here] = np.where(gain > 0, feature, 0)
            out.limits[t, here] = [cuts[f][c] if g > 0 and c < len(cuts[f]) else np.inf for f, c, g in zip(feature, cut, gain)]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.features[t][node]] > out.limits[t][node])
        leaf = node - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (gradient, weight)]
        out.leaves[t] = rate * sums[0] / (sums[1] + smooth)
        total += out.leaves[t][leaf]
    return out
