"""An R-tree over token counts that finds sets with a large overlap.

Tokens are hashed into groups, and a set becomes the point of its counts per
group.  The smaller count of each group, summed up, bounds how many tokens two
sets share; with a box's largest counts it bounds that for every set inside.
"""

from __future__ import annotations

import numpy as np

GROUPS, FAN_OUT = 32, 16


def count_point(tokens: np.ndarray) -> np.ndarray:
    return np.bincount((tokens % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)


def least_overlap(size: int | np.ndarray, other: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Tokens two sets of these sizes must share to be ``percent`` similar (Jaccard)."""
    return -(-percent * (size + other) // (100 + percent))


class CountTree:
    """Boxes over ``points``, packed along their sizes and their fullest groups."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        highs, smallest = points[self.order], sizes[self.order]
        self.levels = [(highs, smallest)]
        while len(highs) > FAN_OUT:
            starts = np.arange(0, len(highs), FAN_OUT)
            highs, smallest = np.maximum.reduceat(highs, starts), np.minimum.reduceat(smallest, starts)
            self.levels.append((highs, smallest))

    def candidates(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of all points whose sets may be ``percent`` similar to that of ``point``."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            highs, smallest = (x[at] for x in self.levels[depth])
            bound = np.minimum(highs, point).sum(axis=1)
            at = at[bound >= least_overlap(size, smallest, percent)]
            if depth:
                below = len(self.levels[depth - 1][0])
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < below]
        return self.order[at]
