"""Elias-Fano coding: sorted integers in about 2 + log2(largest / count) bits each.

Each value is split into low bits, stored as they are, and a high part, stored
in unary in a bit vector.  Counts of ones per block of that vector make any
value readable without decoding those before it.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512


class EliasFano:
    """A non-decreasing sequence of non-negative integers."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self._low, self._high = count, low_bits, low, high
        ones = np.bitwise_count(high).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, int((int(values[-1]) + 1) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(-(-(int(ones[-1]) + 1) // BLOCK_BITS) * BLOCK_BITS, np.uint8)
        high[ones] = 1
        return cls(
            len(values), low_bits, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little")
        )

    def select(self, first: int, last: int) -> np.ndarray:
        """Values ``first`` up to, not including, ``last``."""
        if last <= first:
            return np.zeros(0, np.int64)
        blocks = np.searchsorted(self._before, [first, last - 1], side="right") - 1
        start = int(blocks[0]) * BLOCK_BITS
        bits = np.unpackbits(self._high[start // 8 : (int(blocks[1]) + 1) * BLOCK_BITS // 8], bitorder="little")
        skipped = first - int(self._before[blocks[0]])
        ones = start + np.flatnonzero(bits)[skipped : skipped + last - first]
        high = ones - np.arange(first, last)
        from_bit, to_bit = first * self.low_bits, last * self.low_bits
        low = np.unpackbits(self._low[from_bit // 8 : -(-to_bit // 8)], bitorder="little")
        low = low[from_bit % 8 :][: to_bit - from_bit].reshape(last - first, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def parts(self) -> tuple[dict[str, int], bytes]:
        """Header fields and the stored bytes."""
        header = {"count": self.count, "low_bits": self.low_bits, "low": len(self._low), "high": len(self._high)}
        return header, self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_parts(cls, header: dict[str, int], data: bytes) -> EliasFano:
        stored = np.frombuffer(data, np.uint8)
        return cls(header["count"], header["low_bits"], stored[: header["low"]], stored[header["low"] :])
