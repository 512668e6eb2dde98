"""Gradient-boosted trees with monotonic constraints, for small tables of numbers.

Training runs on a bounded sample in memory. The trees are kept as flat node arrays,
so a batch of rows is scored with a few array operations for each tree level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Nodes of all trees. A leaf points to itself; ``roots`` are the trees' first nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float


def score(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row."""
    total = np.full(len(rows), trees.start)
    index = np.arange(len(rows))
    for root in trees.roots:
        node = np.full(len(rows), root)
        for _ in range(trees.depth):
            goes_left = rows[index, trees.feature[node]] <= trees.threshold[node]
            node = np.where(goes_left, trees.left[node], trees.right[node])
        total += trees.value[node]
    return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, n_trees: int = 40, depth: int = 3,
          rate: float = 0.2, bins: int = 64, least_rows: int = 20, shrink: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels. ``directions`` holds 1 (score may only rise), -1 (only fall) or 0 for each column.

    Without rows, or with one class only, the result has no trees and scores the
    share of class 1, kept off 0 and 1; without rows it scores 0.5.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(np.unique(labels)) > 1:
        edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(rows.shape[1])]
        binned = np.column_stack([np.searchsorted(e, rows[:, j]) for j, e in enumerate(edges)])
        total = np.full(len(rows), start)

        def grow(at: np.ndarray, level: int, low: float, high: float) -> int:
            """Add the node for the rows ``at``; its leaves stay between ``low`` and ``high``."""
            g, h = gradient[at], hessian[at]
            node, best = len(nodes), (1e-6, -1, 0, 0.0)
            nodes.append([0, np.inf, node, node, float(np.clip(-g.sum() / (h.sum() + shrink), low, high)) * rate])
            if level < depth and len(at) >= 2 * least_rows:
                for j, e in enumerate(edges):
                    n, gs, hs = (np.cumsum(np.bincount(binned[at, j], w, len(e) + 1))[:-1] for w in (None, g, h))
                    a = np.clip(-gs / (hs + shrink), low, high)
                    b = np.clip(-(g.sum() - gs) / (h.sum() - hs + shrink), low, high)
                    gain = (gs**2 / (hs + shrink) + (g.sum() - gs)**2 / (h.sum() - hs + shrink)
                            - g.sum()**2 / (h.sum() + shrink))
                    allowed = (n >= least_rows) & (len(at) - n >= least_rows) & (directions[j] * (b - a) >= 0)
                    if len(gain) and np.where(allowed, gain, 0).max() > best[0]:
                        k = int(np.argmax(np.where(allowed, gain, 0)))
                        best = (gain[k], j, k, (a[k] + b[k]) / 2)
            _, j, k, middle = best
            if j < 0:
                total[at] += nodes[node][4]
                return node
            limits = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            first, second = limits.get(int(directions[j]), ((low, high), (low, high)))
            goes_left = binned[at, j] <= k
            nodes[node][:4] = [j, edges[j][k], grow(at[goes_left], level + 1, *first),
                               grow(at[~goes_left], level + 1, *second)]
            return node

        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-total))
            gradient, hessian = p - labels, p * (1 - p)
            roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    table = np.array(nodes, float).reshape(-1, 5)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4],
                 np.array(roots, int), depth, start)
