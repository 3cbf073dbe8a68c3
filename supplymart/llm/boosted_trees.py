"""Small gradient-boosted trees with monotonic constraints, stored as flat node arrays.

Every tree is complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``,
and a node that does not split sends all rows left.  Scoring a batch is one
array look-up per level for all its rows and trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); rows above it go right
    leaf: np.ndarray  # (trees, leaves), in log-odds
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, n_trees: int = 60, depth: int = 3,
                      rate: float = 0.2, n_bins: int = 32, penalty: float = 5.0) -> BoostedTrees:
    """Trees that predict the log-odds of ``y`` = 1.

    ``monotone`` holds for each feature 1 (score never falls as it grows), -1
    (never rises) or 0 (free).  With fewer than two classes there is nothing to
    learn: the model has no trees and its score is 0 for every row.
    """
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), 0.0)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    base = float(np.log(y.mean() / (1 - y.mean())))
    score = np.full(len(y), base)
    trees = []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        tree = _grow(binned, cuts, y - chance, chance * (1 - chance), monotone, depth, n_bins, penalty)
        trees.append((tree[0], tree[1], rate * tree[2]))
        score += rate * tree[2][tree[3]]
    return BoostedTrees(*(np.array([t[i] for t in trees]) for i in range(3)), base)


def _grow(binned, cuts, gradient, hessian, monotone, depth, n_bins, penalty):
    """One tree: split features, thresholds, leaf values, and the leaf of every row."""
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    node = np.zeros(len(binned), dtype=np.int64)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    for parent in range(inner):
        mine = node == parent
        g, h = gradient[mine], hessian[mine]
        value = lambda a, b, at=parent: np.clip(a / (b + penalty), low[at], high[at])
        gain = lambda a, b, w: a * w - 0.5 * (b + penalty) * w * w
        best, chosen = gain(g.sum(), h.sum(), value(g.sum(), h.sum())) + 1e-6, None
        for f, sign in enumerate(monotone):
            if not len(cuts[f]) or not len(g):
                continue
            left_g = np.bincount(binned[mine, f], g, n_bins + 1).cumsum()[: len(cuts[f])]
            left_h = np.bincount(binned[mine, f], h, n_bins + 1).cumsum()[: len(cuts[f])]
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            left, right = value(left_g, left_h), value(right_g, right_h)
            total = gain(left_g, left_h, left) + gain(right_g, right_h, right)
            total[(sign * (right - left) < 0) | (left_h < 1e-9) | (right_h < 1e-9)] = -np.inf
            if total.max() > best:
                at = int(total.argmax())
                best, chosen = total[at], (f, at, sign, (left[at] + right[at]) / 2)
        children = slice(2 * parent + 1, 2 * parent + 3)
        low[children], high[children] = low[parent], high[parent]
        goes_right = np.zeros(len(g), dtype=np.int64)
        if chosen:
            f, at, sign, middle = chosen
            feature[parent], threshold[parent] = f, cuts[f][at]
            goes_right = (binned[mine, f] > at).astype(np.int64)
            if sign:  # no leaf below one child may pass the middle towards the other's side
                upper, lower = (2 * parent + 1, 2 * parent + 2) if sign > 0 else (2 * parent + 2, 2 * parent + 1)
                high[upper], low[lower] = middle, middle
        node[mine] = 2 * parent + 1 + goes_right
    leaf = node - inner
    sums = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, hessian, inner + 1)
    return feature, threshold, np.clip(sums[0] / (sums[1] + penalty), low[inner:], high[inner:]), leaf
