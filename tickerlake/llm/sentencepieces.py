"""SentencePiece encoding that keeps, for every piece, the bytes it came from.

The text is normalised here, through the character map compiled into the model,
by replacing the longest known prefix at each position and noting which source
byte every normalised byte stems from.  The ``sentencepiece`` library then cuts
the normalised text, and piece lengths lead back to spans of the source.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of

SPACE = "▁".encode()
# A normaliser_spec that changes nothing; appended to a model, it takes precedence.
_AS_IT_IS = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])
_USER_DEFINED = 4


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """Model file ``name`` in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, data[at : at + size]
        at += size


class Normalizer:
    """The text normalisation of a SentencePiece model, with source positions."""

    def __init__(self, model: bytes):
        spec, self._symbols = {}, set()
        for field, value in message_fields(model):
            if field == 3:
                spec |= dict(message_fields(value))
            elif field == 1:
                piece = dict(message_fields(value))
                if piece.get(3) == _USER_DEFINED:
                    self._symbols.add(piece[1])
        self._prefix, self._squeeze, self._escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        rules = spec.get(2) or b""
        size = struct.unpack("<I", rules[:4])[0] if rules else 0
        self._trie = np.frombuffer(rules, "<u4", size // 4, 4).tolist() if rules else []
        self._replacements = rules[4 + size :]
        self._longest_symbol = max(map(len, self._symbols), default=0)

    def _rule(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest known prefix of ``text[at:]``."""
        units, found = self._trie, None

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        node = children(units[0])
        for stop in range(at, len(text)):
            node ^= text[stop]
            unit = units[node]
            if unit & 0x800000FF != text[stop]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, stop + 1 - at
        if not found:
            return None
        return self._replacements[found[0] : self._replacements.index(0, found[0])], found[1]

    def _step(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What stands for the characters at ``at``, and how many bytes they take."""
        for size in range(min(self._longest_symbol, len(text) - at), 0, -1):
            if text[at : at + size] in self._symbols:
                return text[at : at + size], size
        if self._trie and (rule := self._rule(text, at)):
            return rule
        size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return text[at : at + size], size

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised ``text``, and the source byte of each of its bytes and of its end."""
        if not text:
            return b"", np.zeros(1, np.int64)
        space = SPACE if self._escape else b" "
        if not (self._trie or self._squeeze or self._symbols):
            return self._spaces_only(text, space)
        out, source, at, after_space = bytearray(), [], 0, self._squeeze
        while self._squeeze and at < len(text) and self._step(text, at)[0] == b" ":
            at += self._step(text, at)[1]
        if at == len(text):
            return b"", np.array([at])
        if self._prefix:
            out += space
            source += [at] * len(space)
        while at < len(text):
            new, size = self._step(text, at)
            if after_space and self._squeeze:
                new = new.lstrip(b" ")
            if new:
                after_space = new.endswith(b" ")
                new = new.replace(b" ", space)
                out += new
                source += [at] * len(new)
            at += size
        end = len(text)
        while self._squeeze and out.endswith(space):
            del out[-len(space) :]
            end = source[len(out)]
            del source[len(out) :]
        return bytes(out), np.array([*source, end])

    def _spaces_only(self, text: bytes, space: bytes) -> tuple[bytes, np.ndarray]:
        wide = np.where(np.frombuffer(text, np.uint8) == 32, len(space), 1)
        source = np.repeat(np.arange(len(text)), wide)
        out = text.replace(b" ", space)
        if self._prefix:
            out, source = space + out, np.concatenate([np.zeros(len(space), np.int64), source])
        return out, np.append(source, len(text))


class SpanEncoder:
    """Ids with begin and end marks, and the source offsets of their pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.normalize = Normalizer(model)
        self._model = SentencePieceProcessor(model_proto=model)
        self._cutter = SentencePieceProcessor(model_proto=model + _AS_IT_IS)
        pieces = range(self._model.vocab_size())
        self._sizes = np.array(
            [1 if self._model.is_byte(i) else len(self._model.id_to_piece(i).encode()) for i in pieces]
        )

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the source byte where each piece starts, then where the last ends.

        The begin mark starts and ends at the first piece, the end mark at the end.
        """
        normal = [self.normalize(t.encode()) for t in texts]
        cut = self._cutter.encode([n.decode() for n, _ in normal], num_threads=1, return_type="numpy")
        marks = self._model.bos_id(), self._model.eos_id()
        for (text, source), ids in zip(normal, cut, strict=True):
            sizes = self._sizes[ids]
            if (ids == self._model.unk_id()).any():
                found = self._cutter.encode(text.decode(), return_type="proto").pieces
                sizes = np.array([1 if self._model.is_byte(p.id) else len(p.piece.encode()) for p in found])
            starts = source[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
            yield np.concatenate([marks[:1], ids, marks[1:]]), np.concatenate([starts[:1], starts, starts[-1:]])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._model.decode([i.tolist() for i in ids], num_threads=1)


@functools.lru_cache(maxsize=2)
def span_encoder(model: bytes) -> SpanEncoder:
    """One encoder per worker process and model."""
    return SpanEncoder(model)


def _encode(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = span_encoder(model)
    for batch in slices(batches, "text", 2 << 20):
        found = list(codec.encode(batch.column("text").to_pylist()))
        ids = [i for i, _ in found]
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                pa.array([s.astype("<u4").tobytes() for _, s in found], pa.binary()),
                pa.array(codec.decode(ids), pa.string()),
            ],
            ["doc_id", "ids", "offsets", "decoded"],
        )


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) with a SentencePiece model.

    Returns doc_id; ``ids`` with begin and end marks; ``offsets``, the byte of
    the text where each id starts and, at last, where the text ends; and the
    ids' ``decoded`` text.  Ids and offsets are little-endian 32-bit integers
    in one binary value.  A null text is empty: only the two marks.  Rows that
    repeat come back as often; other columns are ignored.
    """
    rows = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(
        lambda batches: _encode(batches, model), "doc_id long, ids binary, offsets binary, decoded string"
    )
