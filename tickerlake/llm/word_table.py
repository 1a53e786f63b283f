"""What a worker process keeps between tasks: one model and numbers per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np

#: Memory that a worker's tables of words may take before they start afresh, and what an entry
#: takes besides its word.
HELD_BYTES, ENTRY_BYTES = 128 << 20, 180

_held: dict[str, Any] = {}


def once_per_worker(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` gave this worker process for ``key``.

    Tasks get a copy of a model each; with this, the tables that one task has
    filled serve the next ones.  Only the latest key is held, so a worker that
    goes on to another job gives up the tables of the last one.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def held_bytes(words: Iterable[bytes | str]) -> int:
    """About how much memory entries for ``words`` take."""
    sizes = [len(w) for w in words]
    return sum(sizes) + ENTRY_BYTES * len(sizes)


class WordTable:
    """Maps words to rows of ``width`` numbers that ``describe`` gives for a list of words.

    It starts afresh once it holds ``limit`` bytes, so memory stays bounded.
    """

    def __init__(self, width: int, describe: Callable[[list[str]], np.ndarray], limit: int = HELD_BYTES // 2):
        self._describe, self._limit, self._width = describe, limit, width
        self._clear()

    def _clear(self) -> None:
        self._rows, self._values, self._bytes = {}, np.zeros((1024, self._width), np.float32), 0

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row for each of ``words``, in their order."""
        if self._bytes > self._limit:
            self._clear()
        rows = self._rows
        new = list(set(words).difference(rows))
        if new:
            first = len(rows)
            while first + len(new) > len(self._values):
                self._values = np.concatenate([self._values, np.zeros_like(self._values)])
            self._values[first : first + len(new)] = self._describe(new)
            rows.update(zip(new, range(first, first + len(new)), strict=True))
            self._bytes += held_bytes(new) + 4 * self._width * len(new)
        return self._values[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]
