"""A cover tree over vectors that answers inner-product searches exactly.

Vectors get one more coordinate that brings them all to the same length, so they lie on a
sphere and a larger inner product with a query means a smaller angle to it. Every node is
one vector; its radius is the widest angle to any vector below it. A search opens the most
promising nodes first and leaves out those whose angles show that nothing below them can
enter the answer. Scores come from the whole-number vectors themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH = 512
_SLACK = 1e-6


def exact_type(largest: int, width: int) -> type:
    """The fastest number type in which inner products of such whole-number vectors are exact."""
    return np.float64 if largest * largest * width < 1 << 53 else np.int64


@dataclass(frozen=True)
class CoverTree:
    """Nodes in breadth-first order: the children of node i are ``first[i]:last[i]``."""

    vectors: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    length: float

    @staticmethod
    def build(vectors: np.ndarray) -> CoverTree:
        """Group vectors below one another, each level within half the distance of the level above.

        Vectors at one level below the same node are further apart than that level's
        distance. Equal vectors become children of the first of them.
        """
        exact = vectors.astype(np.float64)
        squares = np.square(exact).sum(axis=1)
        length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        sphere = np.hstack([exact, np.sqrt(np.maximum(0, length * length - squares))[:, None]]) / length
        n = len(exact)
        rows, first, last, radius = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n)
        queue = [(0, np.arange(1, n))] if n else []
        for node, (centre, below) in enumerate(queue):  # grows as it is read
            rows[node], first[node] = centre, len(queue)
            if len(below):
                apart = _distances(sphere[below], sphere[[centre]])[:, 0]
                radius[node] = _angle(apart.max())
                queue += _children(sphere, below, apart)
            last[node] = len(queue)
        return CoverTree(vectors[rows], rows, first, last, radius, length)

    def search(self, query: np.ndarray, wanted: np.ndarray, ids: np.ndarray, lows: np.ndarray, highs: np.ndarray,
               most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``most`` wanted nodes of highest score within it.

        ``wanted`` and ``ids`` go by node; equal scores are ordered by id. Returns the
        scores and ids of each window. The tree must not be empty, and products must be exact in
        the type of its vectors (see `exact_type`).
        """
        reach = float(np.linalg.norm(query.astype(np.float64))) * self.length
        floors = lows
        scores, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        fresh, nodes, upper, lower = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0)
        width = 4
        while len(fresh):
            own = (self.vectors[fresh] @ query).astype(np.int64)
            good = wanted[fresh] & (own >= floors.min()) & (own <= highs.max())
            if good.any():
                scores, found, floors = _best(np.append(scores, own[good]), np.append(found, ids[fresh[good]]), lows, highs, most)
            inner = self.last[fresh] > self.first[fresh]
            angle = np.arccos(np.clip(own[inner] / max(reach, 1.0), -1, 1))
            spread = self.radius[fresh[inner]]
            nodes = np.append(nodes, fresh[inner])
            upper = np.append(upper, reach * (np.cos(np.maximum(0, angle - spread)) + _SLACK))
            lower = np.append(lower, reach * (np.cos(np.minimum(np.pi, angle + spread)) - _SLACK))
            open_ = np.flatnonzero(((upper[:, None] >= floors) & (lower[:, None] <= highs)).any(axis=1))
            open_ = open_[np.argsort(-upper[open_], kind="stable")]
            now, later = open_[:width], open_[width:]
            fresh = np.concatenate([fresh[:0], *(np.arange(self.first[i], self.last[i]) for i in nodes[now])])
            nodes, upper, lower, width = nodes[later], upper[later], lower[later], 2 * width
        return [(scores[a:b], found[a:b]) for a, b in _windows(scores, lows, highs, most)]


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distances on the unit sphere, pairwise."""
    return np.sqrt(np.maximum(0, 2 - 2 * (left @ right.T)))


def _angle(distance: float) -> float:
    return 2 * float(np.arcsin(min(1.0, distance / 2)))


def _children(sphere: np.ndarray, below: np.ndarray, apart: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Cover the vectors below a node, coarse levels first; each child takes those near it."""
    found: list[tuple[int, np.ndarray]] = []
    while len(below):
        reach = apart.max() / 2
        if reach <= 1e-7:  # equal up to rounding
            return found + [(int(x), below[:0]) for x in below]
        rest, near = below[apart > reach], apart <= reach
        below, apart = below[near], apart[near]
        while len(rest):
            head = rest[:_BATCH]
            close = _distances(sphere[head], sphere[head]) <= reach
            free, chosen = np.ones(len(head), dtype=bool), []
            for i in range(len(head)):
                if free[i]:
                    chosen.append(i)
                    free &= ~close[i]
            centres = head[chosen]
            distance = _distances(sphere[rest], sphere[centres])
            owner = distance.argmin(axis=1)
            taken = distance[np.arange(len(rest)), owner] <= reach
            taken[chosen], owner[chosen] = True, np.arange(len(chosen))
            members, owners = rest[taken], owner[taken]
            order = np.argsort(owners, kind="stable")
            parts = np.split(members[order], np.searchsorted(owners[order], np.arange(1, len(chosen))))
            found += [(int(c), part[part != c]) for c, part in zip(centres, parts)]
            rest = rest[~taken]
    return found


def _windows(scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Places of each window's first scores in a falling list."""
    starts = np.searchsorted(-scores, -highs, side="left")
    ends = np.searchsorted(-scores, -lows, side="right")
    return [(int(a), int(max(a, min(b, a + most)))) for a, b in zip(starts, ends)]


def _best(scores: np.ndarray, found: np.ndarray, lows: np.ndarray, highs: np.ndarray, most: int):
    """Keep what can still count, and raise each full window's floor to its last score."""
    order = np.lexsort((found, -scores))
    scores, found = scores[order], found[order]
    windows = _windows(scores, lows, highs, most)
    floors = np.array([scores[b - 1] if b - a == most else low for (a, b), low in zip(windows, lows)], dtype=np.int64)
    keep = np.zeros(len(scores), dtype=bool)
    for a, b in windows:
        keep[a:b] = True
    return scores[keep], found[keep], floors
