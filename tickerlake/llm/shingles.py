"""Sets of word shingles as sorted hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from tickerlake.llm.word_table import HELD_BYTES, held_bytes

#: Bits kept of a shingle's hash where sets are stored and compared.
TOKEN_BITS, TOKEN_BYTES = 40, 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class ShingleHasher:
    """Distinct ``size``-word shingles of texts; a shorter text is one shingle.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """

    def __init__(self, size: int):
        self.size, self._words, self._bytes = size, {}, 0

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        known = self._words
        try:
            return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        except KeyError:
            if self._bytes > HELD_BYTES:
                known.clear()
                self._bytes = 0
            new = set(words).difference(known)
            self._bytes += held_bytes(new)
            known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
            return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: bytes) -> np.ndarray:
        """Sorted distinct 64-bit hashes."""
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes, size = self._hashes(words), min(self.size, len(words))
        total = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            total = (total + hashes[i : len(words) - size + 1 + i]) * _ODD
        return np.unique(mixed(total + np.uint64(size)))


def to_bytes(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes cut to their leading bits."""
    wide = (hashes >> np.uint64(64 - TOKEN_BITS)).astype("<u8")
    return wide.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def from_bytes(stored: bytes) -> np.ndarray:
    wide = np.zeros((len(stored) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(stored, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel()
