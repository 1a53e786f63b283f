"""Packing documents into training sequences of a fixed length.

Only lengths matter to a packing, and there are at most ``size`` of them, so
the plan is made on the histogram of lengths, whatever the corpus holds.
Patterns of two or three lengths that fill a sequence to its last token are
fitted to the histogram by non-negative least squares; their rounded repeat
counts take the documents they suit, and best-fit decreasing packs all others.
Where best fit alone needs fewer sequences, its plan is taken.  Every document then
looks up its place by its length and its number among documents of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.tokens import encoder
from tickerlake.session import materialize

#: Second lengths tried with each longest length of a three-document pattern.
PARTNERS = 16
SWEEPS = 12


def length_patterns(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Patterns of two or three lengths that leave no token of a sequence empty.

    ``histogram[n]`` counts documents of ``n`` tokens; its last index is the
    sequence length.
    """
    size = len(histogram) - 1
    present = np.flatnonzero(histogram[:size])
    if not len(present):
        return []

    def fitting(room: int) -> int:
        at = np.searchsorted(present, room, side="right")
        return int(present[at - 1]) if at else 0

    found = {}
    for longest in present[::-1].tolist():
        room = size - longest
        if (last := fitting(room)) == room:
            found[tuple(sorted((longest, last), reverse=True))] = None
        step = max(1, room // PARTNERS)
        for second in range(1 + longest % step, room, step):
            second = fitting(second)
            third = fitting(room - second) if second else 0
            if third and longest + second + third == size:
                found[tuple(sorted((longest, second, third), reverse=True))] = None
    return list(found)


def fit_repeats(histogram: np.ndarray, patterns: list[tuple[int, ...]]) -> list[float]:
    """Repeats of each pattern that come closest to ``histogram``, none negative.

    Solves the least-squares problem one pattern at a time, each step setting
    one count to its best value while the others stand.
    """
    left = histogram.astype(float).tolist()
    repeats = [0.0] * len(patterns)
    norms = [sum(p.count(n) for n in p) for p in patterns]
    for _ in range(SWEEPS):
        for i, pattern in enumerate(patterns):
            step = max(sum([left[n] for n in pattern]) / norms[i], -repeats[i])
            if step:
                repeats[i] += step
                for n in pattern:
                    left[n] -= step
    return repeats


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: sequences as (lengths, how many alike)."""
    size = len(histogram) - 1
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    spaces = np.zeros(size + 1, bool)

    def put(lengths: tuple[int, ...], alike: int, space: int) -> None:
        if alike:
            open_[space].append((lengths, alike))
            spaces[space] = True

    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            space = length + int(spaces[length:].argmax())
            if not spaces[space]:
                each, lengths, alike, space = size // length, (), count, size
            else:
                each = space // length
                lengths, alike = open_[space].pop()
                spaces[space] = bool(open_[space])
            each = min(each, count)
            used = min(alike, count // each)
            if lengths:
                put(lengths, alike - used, space)
            put(lengths + (length,) * each, used, space - each * length)
            count -= used * each
    return [entry for entries in open_.values() for entry in entries]


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold every document of ``histogram``, as (lengths, how many alike)."""
    left = histogram.astype(np.int64)
    alone = best_fit(left)
    patterns = length_patterns(left)
    plan = []
    for pattern, repeats in zip(patterns, fit_repeats(left, patterns), strict=True):
        most = min(int(left[n]) // pattern.count(n) for n in pattern)
        repeats = min(round(repeats), most)
        if repeats > 0:
            plan.append((pattern, repeats))
            for n in pattern:
                left[n] -= repeats
    return min(plan + best_fit(left), alone, key=lambda p: sum(alike for _, alike in p))


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where documents go: runs of same-length documents, by length and first number."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, alike in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += alike
            offset += length
        sequence += alike
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), defaultdict(int)
    end = np.array([end_id], "<u4").tobytes()
    for batch in slices(batches, "text"):
        columns: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "part", "number")}
        encoded = encoder(tokenizer).encode(batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
            ids += end
            total = len(ids) // 4
            bounds = [0, *range(total % size or size, total + 1, size)]
            for piece, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                length = stop - start
                row = (doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, seen[length])
                seen[length] += 1
                for values, value in zip(columns.values(), row, strict=True):
                    values.append(value)
        yield pa.record_batch(
            [pa.array(v, pa.int32() if k in ("piece", "part") else pa.int64()) for k, v in columns.items()], list(columns)
        )


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer.  Each document is its ids and
    ``end_id``; one longer than ``size`` is cut into pieces of ``size``, of
    which the first may be shorter.  Returns a row per piece: doc_id, piece,
    start (ids of its document before it), length, ids_crc32, sequence_id and
    offset (its place there, without gaps).  A null or empty text is one
    ``end_id``; rows that repeat are packed as often as they come; an empty
    table gives no rows; other columns are ignored.
    """
    rows = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        lambda batches: _pieces(batches, tokenizer, size, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long",
    )
    pieces = materialize(rows, "packing/pieces")
    counts = pieces.groupBy("part", "length").count()
    # At most one row for each length up to `size` comes back here.
    totals = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()
    histogram = np.zeros(size + 1, np.int64)
    for row in totals:
        histogram[row["length"]] = row["n"]
    table = places(plan_sequences(histogram))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("number") + F.col("before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted key for (length, first number): numbers stay below 2**48.
        keys = (table["length"] << 48) + table["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            placed = [table["sequence"][at] + number - table["first"][at], table["offset"][at]]
            yield pa.record_batch(
                [*kept, *map(pa.array, placed)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
