"""Byte-level BPE ids of whole texts, fast enough for a corpus.

Byte-level BPE never merges across the pieces its pre-tokeniser cuts, and that
pre-tokeniser always cuts after the last letter of a run and before a white-space
character that a visible one follows.  Texts are therefore cut there first, and
each distinct piece goes through the ``tokenizers`` library once per worker
instead of once per occurrence.  The ids are those of encoding the text as a whole.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa

from tickerlake.llm.word_table import HELD_BYTES, held_bytes, once_per_worker

# What a byte of UTF-8 says about its character; where that takes further bytes, texts stay uncut.
_LETTER, _NO_LETTER, _SPACE, _VISIBLE, _LATIN, _LATIN_END, _MARK = (1 << i for i in range(7))
_KINDS = np.zeros(256, np.uint8)
_KINDS[:0x80] = _NO_LETTER | _VISIBLE
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = _LETTER | _VISIBLE
# The separators \x1c-\x1f, which Python counts as white space, are ordinary characters to the tokenizers.
_KINDS[list(b"\t\n\v\f\r ")] = _NO_LETTER | _SPACE
# White space beyond ASCII begins with C2 and E1 to E3.
_KINDS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE
# U+00C0 to U+023F are letters but for the signs of multiplication and division, C3 97 and C3 B7.
_KINDS[0xC3:0xC9] |= _LATIN
_KINDS[0x80:0xC0] = _LATIN_END
_KINDS[[0x97, 0xB7]] = 0
# Dashes, quotes and spaces from U+2000 to U+203F are E2 80 and one more byte.
_KINDS[0xE2] = _MARK

#: Pieces that go through the library in one call.
LINES = 200


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer file ``name`` in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all ``texts``, and for each text and the end the number of pieces before it."""
    texts = texts.cast(pa.large_string())
    _, ends, held = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, size = int(ends[0]), int(ends[-1] - ends[0])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    data, ends = np.frombuffer(held, np.uint8)[first : first + size], ends - first
    kinds = _KINDS[data]
    starts = np.zeros(size, bool)
    starts[:-1] = (kinds[:-1] & _SPACE != 0) & (kinds[1:] & _VISIBLE != 0)
    # What follows the last character of a text is another text.
    starts[ends[1:] - 1] = False
    letter_ends = kinds & _LETTER != 0
    letter_ends[1:] |= (kinds[:-1] & _LATIN != 0) & (kinds[1:] & _LATIN_END != 0)
    others = kinds & _NO_LETTER != 0
    others[:-1] |= (kinds[:-1] & _MARK != 0) & (data[1:] == 0x80)
    starts[1:] |= letter_ends[:-1] & others[1:]
    starts[ends[:-1][np.diff(ends) > 0]] = True
    at = np.flatnonzero(starts)
    bounds = pa.py_buffer(np.append(at, size) + first)
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, bounds, held]), np.searchsorted(at, ends)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids; special tokens in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        spec = json.loads(tokenizer_json)
        cut = spec.get("pre_tokenizer") or {}
        self._by_piece = (
            cut.get("type") == "ByteLevel"
            and not cut.get("add_prefix_space")
            and cut.get("use_regex", True)
            and not spec.get("normalizer")
        )
        newline = self._encode(["\n"])[0]
        self._newline = int.from_bytes(newline, "little") if len(newline) == 4 else None
        # Ids by piece; once that table is full it becomes `_words`, from which words still in use move on.
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The fast form leaves out where each token stands in its text.
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces; many go through the library as the lines of one text."""
        # White space at an end could merge with the line's end.
        lines = [p for p in pieces if p[-1:].strip() and p[:2].strip() and "\n" not in p] if self._newline is not None else []
        ids = {}
        for first in range(0, len(lines), LINES):
            some = lines[first : first + LINES]
            held = self._encode(["\n".join(some)])[0]
            ends = (4 * np.flatnonzero(np.frombuffer(held, "<u4") == self._newline)).tolist()
            ids.update(zip(some, [held[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(held)], strict=True)], strict=True))
        # Ids take up to four bytes for each byte of a piece.
        self._held += held_bytes(pieces) + 3 * sum(map(len, pieces))
        rest = [p for p in pieces if p not in ids] if len(ids) < len(pieces) else []
        return ids | dict(zip(rest, self._encode(rest), strict=True)) if rest else ids

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Ids of each text, four bytes each."""
        if not self._by_piece:
            return self._encode(texts if isinstance(texts, list) else texts.to_pylist())
        if self._held > HELD_BYTES // 2:
            self._words, self._pieces, self._held = self._pieces, {}, 0
        pieces, bounds = _cut(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        pieces, known = pieces.dictionary_encode(), self._pieces
        distinct = pieces.dictionary.to_pylist()
        found = list(map(known.get, distinct))
        if new := [p for p, ids in zip(distinct, found, strict=True) if ids is None]:
            kept = {p: self._words[p] for p in new if p in self._words}
            self._held += held_bytes(kept) + sum(map(len, kept.values()))
            known.update(kept)
            known.update(self._encode_pieces([p for p in new if p not in kept]))
            found = [known[p] if ids is None else ids for p, ids in zip(distinct, found, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(pieces.indices)
        _, ends, held = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[bounds].tolist()
        held = memoryview(held or b"")
        return [bytes(held[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return once_per_worker(f"tokenizer {hash(tokenizer_json)}", lambda: TextEncoder(tokenizer_json))
