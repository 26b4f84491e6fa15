"""Small gradient-boosted decision trees with monotonic constraints.

Trees are complete binary trees of one depth, flattened into arrays: node ``i``
of a tree has its children at ``2i + 1`` and ``2i + 2``.  A row moves down all
trees at once, one vectorised step per level.  Fitting works on a bounded
sample of rows that the caller gathers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees as arrays of shape (trees, nodes); leaves are the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of a (rows, features) array."""
        at = np.zeros((len(rows), len(self.feature)), dtype=np.int64)
        tree = np.arange(len(self.feature))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[each, self.feature[tree, at]] > self.threshold[tree, at]
            at = 2 * at + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[tree, at].sum(axis=1))))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, *, trees: int = 60,
                      depth: int = 3, rate: float = 0.2, bins: int = 32, min_weight: float = 2.0,
                      penalty: float = 1.0) -> BoostedTrees:
    """Fit logistic boosting on a (rows, features) array and 0/1 labels.

    ``monotone`` holds +1, -1 or 0 per feature: the probability may then only
    rise, only fall, or do either as that feature grows.  A split that breaks
    the rule is refused, and both children are held on their own side of the
    parent's middle value, so deeper splits can't break it either.
    Thresholds lie midway between the nearest rows on both sides of a cut.
    With no rows, or labels all equal, the result is a constant.
    """
    n, width = rows.shape
    nodes, inner = 2 ** (depth + 1) - 1, 2 ** depth - 1
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    out = BoostedTrees(np.zeros((trees, nodes), dtype=np.int64), np.full((trees, nodes), np.inf),
                       np.zeros((trees, nodes)), base, depth)
    if not n or labels.min() == labels.max():
        return out
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        at = np.zeros(n, dtype=np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for node in range(nodes):
            own = np.flatnonzero(at == node)
            g, h = slope[own].sum(), weight[own].sum()
            best = np.clip(g / (h + penalty), low[node], high[node])
            out.value[t, node] = best * rate
            if node >= inner:
                continue
            found = _best_split(binned[own], slope[own], weight[own], edges, monotone, low[node], high[node],
                                min_weight, penalty)
            left, right = 2 * node + 1, 2 * node + 2
            low[[left, right]], high[[left, right]] = low[node], high[node]
            if found is None:
                at[own] = left
                continue
            f, cut, middle = found
            above, values = binned[own, f] > cut, rows[own, f]
            out.feature[t, node], out.threshold[t, node] = f, _midway(values[~above].max(), values[above].min())
            at[own] = np.where(above, right, left)
            if monotone[f] > 0:
                high[left] = low[right] = middle
            elif monotone[f] < 0:
                low[left] = high[right] = middle
        score += out.value[t, at]
    return out


def _midway(below: float, above: float) -> float:
    """A threshold as far from the rows on one side of a cut as from those on the other."""
    middle = below + (above - below) / 2
    return middle if middle < above else below


def _best_split(binned, slope, weight, edges, monotone, low, high, min_weight, penalty):
    """(feature, bin, middle of the children's values) with the largest gain, or None."""
    total_g, total_h = slope.sum(), weight.sum()
    best, found = 1e-6, None
    for f, edge in enumerate(edges):
        if not len(edge):
            continue
        g = np.cumsum(np.bincount(binned[:, f], weights=slope, minlength=len(edge) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], weights=weight, minlength=len(edge) + 1))[:-1]
        left = np.clip(g / (h + penalty), low, high)
        right = np.clip((total_g - g) / (total_h - h + penalty), low, high)
        gain = (2 * g * left - (h + penalty) * left ** 2 + 2 * (total_g - g) * right
                - (total_h - h + penalty) * right ** 2 - total_g ** 2 / (total_h + penalty))
        allowed = (h >= min_weight) & (total_h - h >= min_weight) & (monotone[f] * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = gain[k], (f, k, (left[k] + right[k]) / 2)
    return found
