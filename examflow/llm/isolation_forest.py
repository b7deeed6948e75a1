"""Isolation forest: rows that few random splits set apart are anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random binary tree over ``n`` rows isolates one of them."""
    n = np.asarray(n, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        paths = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n > 2, paths, np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Trees side by side; a leaf is its own child, and holds the path length that it stands for."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    rows: int

    def scores(self, values: np.ndarray, chunk: int = 8192) -> np.ndarray:
        """Anomaly score of each row from 0 to 1; about 0.5 for a typical row."""
        out = np.empty(len(values))
        trees = np.arange(len(self.feature))[None, :]
        for low in range(0, len(values), chunk):
            part = values[low:low + chunk]
            node = np.zeros((len(part), len(self.feature)), dtype=np.int64)
            rows = np.arange(len(part))[:, None]
            for _ in range(self.depth):
                right = part[rows, self.feature[trees, node]] >= self.split[trees, node]
                node = self.child[trees, node, right.astype(np.int64)]
            out[low:low + chunk] = self.path[trees, node].mean(axis=1)
        return 2.0 ** (-out / max(float(mean_path(self.rows)), 1.0))


def fit_forest(values: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 17) -> Forest:
    """Grow each tree over its own random rows, splitting a random feature at a random point."""
    rng = np.random.default_rng(seed)
    rows = min(rows_per_tree, len(values))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    size = 2 ** (depth + 1)
    feature = np.zeros((trees, size), dtype=np.int64)
    split = np.zeros((trees, size))
    child = np.tile(np.arange(size)[None, :, None], (trees, 1, 2))
    path = np.zeros((trees, size))
    for t in range(trees):
        nodes = [(0, 0, values[rng.choice(len(values), rows, replace=False)])]
        used = 1
        while nodes:
            node, level, part = nodes.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                path[t, node] = level + mean_path(len(part))
                continue
            feature[t, node] = f = rng.choice(varied)
            split[t, node] = s = rng.uniform(low[f], high[f])
            right = part[:, f] >= s
            child[t, node] = used, used + 1
            nodes += [(used, level + 1, part[~right]), (used + 1, level + 1, part[right])]
            used += 2
    return Forest(feature, split, child, path, depth, rows)
