"""K-d trees over the letter counts of equally long words.

A coordinate is a letter with a threshold, such as "two or more e"; a word's code
has a bit for each coordinate it reaches.  One edit changes one letter's count by
one, or two letters' counts by one each, and so at most one bit upwards and one
downwards.  The tree splits words on one coordinate a level, and a search enters
only the boxes that so few changes can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

COORDINATES = 63
_NO_SPLIT = 63  # this bit is never set


def letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points, all below 256, for each of ``words``, which have ``length`` letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


class Coordinates:
    """The letter thresholds that divide a sample of words most evenly."""

    def __init__(self, sample: np.ndarray):
        found = []
        for letter in np.unique(sample).tolist():
            counts = (sample == letter).sum(1)
            shares = {t: float((counts >= t).mean()) for t in np.unique(counts[counts > 0]).tolist()}
            found += [(abs(share - 0.5), letter, threshold) for threshold, share in shares.items()]
        self._thresholds: dict[int, list[tuple[int, int]]] = {}
        for bit, (_, letter, threshold) in enumerate(sorted(found)[:COORDINATES]):
            self._thresholds.setdefault(letter, []).append((bit, threshold))

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """A 64-bit code for each row of letters."""
        codes = np.zeros(len(rows), np.uint64)
        for letter, thresholds in self._thresholds.items():
            counts = (rows == letter).sum(1)
            for bit, threshold in thresholds:
                codes |= (counts >= threshold).astype(np.uint64) << np.uint64(bit)
        return codes


class Tree:
    """``2 ** depth`` leaves; a node's children are split by the bit that halves its codes best."""

    def __init__(self, codes: np.ndarray, depth: int):
        self.depth = depth
        self._bits = np.full(1 << depth, _NO_SPLIT, np.uint64)
        nodes = np.ones(len(codes), np.int64)
        set_bits = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for _ in range(depth if len(codes) else 0):
            order = np.argsort(nodes, kind="stable")
            present, starts, sizes = np.unique(nodes[order], return_index=True, return_counts=True)
            held = np.add.reduceat(set_bits[order], starts, axis=0, dtype=np.int64)
            smaller_half = np.minimum(held, sizes[:, None] - held)
            best = smaller_half.argmax(1)
            splits = smaller_half[np.arange(len(present)), best] > 0
            self._bits[present] = np.where(splits, best, _NO_SPLIT)
            nodes = self._children(nodes, codes)[0]

    def _children(self, nodes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (codes >> self._bits[nodes]) & np.uint64(1)
        return 2 * nodes + bits.astype(np.int64), bits.astype(bool)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """The leaf from 0 that holds each code."""
        nodes = np.ones(len(codes), np.int64)
        for _ in range(self.depth):
            nodes = self._children(nodes, codes)[0]
        return nodes - (1 << self.depth)

    def reach(self, codes: np.ndarray, gained: int, lost: int) -> tuple[np.ndarray, np.ndarray]:
        """Every leaf that may hold codes with up to ``gained`` more bits and ``lost`` fewer.

        Returns positions in ``codes`` and leaves, one pair each.
        """
        rows, nodes = np.arange(len(codes)), np.ones(len(codes), np.int64)
        gains, losses = np.full(len(codes), gained), np.full(len(codes), lost)
        for _ in range(self.depth):
            near, bits = self._children(nodes, codes[rows])
            crosses = (self._bits[nodes] != _NO_SPLIT) & np.where(bits, losses > 0, gains > 0)
            far, bits = near[crosses] ^ 1, bits[crosses]
            rows, nodes = np.concatenate([rows, rows[crosses]]), np.concatenate([near, far])
            gains = np.concatenate([gains, gains[crosses] - ~bits])
            losses = np.concatenate([losses, losses[crosses] - bits])
        return rows, nodes - (1 << self.depth)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` differ from those of ``b`` in exactly one letter."""
    return (a != b).sum(1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are those of ``a`` with one letter more."""
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= a.shape[1]


class WordIndex:
    """Searches words of one length for those that one edit turns a given word into."""

    LEAF_WORDS, PAIR_BYTES = 128, 1 << 24

    def __init__(self, rows: np.ndarray, coordinates: Coordinates):
        self._coordinates, codes = coordinates, coordinates.codes(rows)
        self._tree = Tree(codes, max(0, (len(rows) // self.LEAF_WORDS).bit_length()))
        leaves = self._tree.leaves(codes)
        self._order = np.argsort(leaves, kind="stable")
        self._rows, self._codes = rows, codes[self._order]
        self._ends = np.searchsorted(leaves[self._order], np.arange((1 << self._tree.depth) + 1))

    def _candidates(self, codes: np.ndarray, gained: int, lost: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        queries, leaves = self._tree.reach(codes, gained, lost)
        order = np.argsort(leaves, kind="stable")
        queries, starts = queries[order], np.searchsorted(leaves[order], np.arange((1 << self._tree.depth) + 1))
        for leaf in range(1 << self._tree.depth):
            first, end = self._ends[leaf], self._ends[leaf + 1]
            step = max(1, self.PAIR_BYTES // 8 // max(1, end - first))
            for start in range(starts[leaf], starts[leaf + 1] if end > first else 0, step):
                some = queries[start : min(start + step, starts[leaf + 1])]
                changed = codes[some][:, None] ^ self._codes[None, first:end]
                query, found = np.divmod(np.flatnonzero(np.bitwise_count(changed) <= gained + lost), end - first)
                query, found = some[query], first + found
                fits = np.bitwise_count(self._codes[found] & ~codes[query]) <= gained
                fits &= np.bitwise_count(codes[query] & ~self._codes[found]) <= lost
                yield query[fits], self._order[found[fits]]

    def near(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``rows`` and in the index, whose words are one edit apart.

        ``rows`` are as long as the indexed words or have one letter less.
        """
        same = rows.shape[1] == self._rows.shape[1]
        check = one_replaced if same else one_inserted
        for queries, found in self._candidates(self._coordinates.codes(rows), 1, int(same)):
            step = max(1, self.PAIR_BYTES // self._rows.shape[1])
            for start in range(0, len(queries), step):
                q, f = queries[start : start + step], found[start : start + step]
                near = check(rows[q], self._rows[f])
                yield q[near], f[near]
