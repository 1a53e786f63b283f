"""Joining documents whose word shingles overlap, exactly and without comparing all.

Equal sets are one set from the start.  Tokens take about as much room as the
texts, so they are made anew where they are needed instead of being stored, and
only those of neighbours move.  Two similar sets differ in few tokens, so when tokens are hashed into more groups than that, a known number of groups is
the same in both.  Sets that share fewer groups with each other cannot be
similar; links between the rest form small neighbourhoods.  Inside each one, an R-tree
over token counts proposes pairs, and comparing their tokens decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.components import connected_components
from tickerlake.llm.count_tree import CountTree, count_point, least_overlap
from tickerlake.llm.shingles import TOKEN_BITS, ShingleHasher, from_bytes, mixed, to_bytes
from tickerlake.session import materialize

#: Sets that one task compares with each other; larger neighbourhoods are cut into blocks.
BLOCK_SETS = 2000
#: Largest size of one size band over the largest of the band below.
BAND_RATIO = 1.5
#: Groups for each token by which sets of a band may differ: more of them give
#: more keys, of which similar sets share a larger part.
GROUPS_PER_DIFFERENCE = 1.25
#: Tokens of all sets for each bucket that keys are dealt to, and keys that a task deals at once.
BUCKET_TOKENS, DEALT_KEYS = 1 << 18, 1 << 20
#: How a key is packed on its way to its bucket: its hash, its set's mark, and the keys to share (or fewer).
HASH_BITS, MARK_BITS, NEEDED_BITS = 26, 32, 6
#: Keys that more sets have are common: pairs of their sets are not counted.
COMMON_SETS = 16
#: Bits that tell which documents may hold a neighbour's tokens; if several meet in a bit, more tokens move.
WANTED_BITS = 1 << 25


def _hashed(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int | None]]]:
    """Slices of ``batches`` with each text's shingles and the id of their set."""
    hasher = ShingleHasher(words)
    for batch in slices(batches, "text"):
        found = [hasher(t) for t in batch.column("text").to_pylist()]
        yield batch, found, [xxhash.xxh3_64_intdigest(h.tobytes()) - (1 << 63) if len(h) else None for h in found]


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, found, ids in _hashed(batches, words):
        sizes = pa.array([len(h) for h in found], pa.int64())
        yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])


def _wanted_tokens(batches: Iterable[pa.RecordBatch], words: int, wanted: bytes) -> Iterator[pa.RecordBatch]:
    """Tokens of the documents whose ``bit`` is set in ``wanted``."""
    bits = np.frombuffer(wanted, np.uint8)

    def chosen() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            yield batch.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))

    for batch, found, ids in _hashed(chosen(), words):
        tokens = pa.array([to_bytes(h) for h in found], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.int64()), tokens], ["first_doc", "set_id", "tokens"])


class GroupKeys:
    """Keys of which any two sets that are ``percent`` similar share a known number.

    Sizes are cut into bands; a set has keys for its own band and for those a
    larger similar set may lie in.  Within a band, similar sets differ in at
    most ``apart`` tokens, so all other groups are equal.  Should those all be
    empty, both sets have that many empty groups, and both are grouped once
    more in another way.
    """

    def __init__(self, percent: int):
        self.percent, self._tops = percent, [1]

    def _apart(self, sizes: int) -> int:
        """Most tokens by which similar sets of these summed sizes differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def _bands(self, size: int) -> list[int]:
        largest = 100 * size // self.percent
        while self._tops[-1] < largest:
            self._tops.append(max(self._tops[-1] + 1, int(self._tops[-1] * BAND_RATIO)))
        first, last = np.searchsorted(self._tops, [size, largest])
        return self._tops[first : last + 1]

    def __call__(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """64-bit keys for sorted ``tokens``, and how many of them a similar set has at least."""
        size, keys, shared = len(tokens), [], []
        for top in self._bands(size):
            apart = self._apart(2 * top)
            groups = 1 + (int(apart * GROUPS_PER_DIFFERENCE) + 2 if apart else 0)
            equal = groups - self._apart(size + min(top, 100 * size // self.percent))
            turn, values = 0, tokens
            while True:
                # Groups are stretches of the hash space, so each is a run of sorted tokens.
                edges = (np.arange(groups + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS)) // np.uint64(groups)
                bounds = np.searchsorted(values, edges)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)])
                filled = np.flatnonzero(np.diff(bounds))
                content = sums[bounds[filled + 1]] - sums[bounds[filled]]
                salt = np.uint64(((top << 24) + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
                keys.append(mixed(content + mixed(filled.astype(np.uint64) + salt)))
                empty = groups - len(filled)
                if empty < equal:
                    shared.append(1 if turn else equal - empty)
                    break
                turn += 1
                values = np.sort(mixed(tokens + np.uint64(turn)) >> np.uint64(64 - TOKEN_BITS))
                shared.append(1)
        return np.concatenate(keys), min(shared)


_KEYS = ["key", "set_id", "needed"]


def _mark(set_id: Column) -> Column:
    """The part of a set's id that travels with its keys; sets with equal marks become neighbours."""
    return F.shiftrightunsigned(set_id, 64 - MARK_BITS)


def _dealt_keys(batches: Iterable[pa.RecordBatch], words: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys of all sets, packed into one row for each bucket and ``DEALT_KEYS`` keys."""
    make, seen, held, n = GroupKeys(percent), set(), [], 0

    def dealt() -> pa.RecordBatch:
        keys, packed = (np.concatenate(c) for c in zip(*held, strict=True))
        bucket = (keys >> np.uint64(HASH_BITS)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        numbers, starts = np.unique(bucket[order], return_index=True)
        rows = [part.tobytes() for part in np.split(packed[order], starts[1:])]
        return pa.record_batch([pa.array(numbers.astype(np.int64)), pa.array(rows, pa.binary())], ["bucket", "packed"])

    for _, found, ids in _hashed(batches, words):
        for hashes, set_id in zip(found, ids, strict=True):
            if set_id is None or set_id in seen:  # copies say nothing new
                continue
            seen.add(set_id)
            keys, needed = make(from_bytes(to_bytes(hashes)))
            mark = (set_id % (1 << 64)) >> (64 - MARK_BITS)
            tail = np.uint64(mark << NEEDED_BITS | min(needed, (1 << NEEDED_BITS) - 1))
            held.append((keys, keys << np.uint64(64 - HASH_BITS) | tail))
            n += len(keys)
            if n >= DEALT_KEYS:
                yield dealt()
                held, n = [], 0
    if held:
        yield dealt()


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``bucket``: the keys that several sets have."""
    rows = ((bucket, packed) for b in batches for bucket, packed in zip(*(b.column(c).to_pylist() for c in ("bucket", "packed")), strict=True))
    for bucket, parts in itertools.groupby(rows, key=lambda row: row[0]):
        packed = np.frombuffer(b"".join(part for _, part in parts), np.uint64).copy()
        packed.sort()
        key = packed >> np.uint64(64 - HASH_BITS) | np.uint64(bucket << HASH_BITS)
        mark = packed >> np.uint64(NEEDED_BITS) & np.uint64((1 << MARK_BITS) - 1)
        needed = packed & np.uint64((1 << NEEDED_BITS) - 1)
        columns = [pa.array(c) for c in (key.view(np.int64), mark.view(np.int64), needed.astype(np.int32))]
        yield from _shared([pa.record_batch(columns, _KEYS)])


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and set: those whose key several sets have, each once."""
    last, alone = None, False
    for batch in batches:
        keys, ids, needed = (batch.column(c).to_numpy() for c in _KEYS)
        if last is not None:
            keys, ids, needed = (np.concatenate([[x], c]) for x, c in zip(last, (keys, ids, needed), strict=True))
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        keys, ids, needed = keys[fresh], ids[fresh], needed[fresh].astype(np.int32)
        like_next = np.append(keys[1:] == keys[:-1], False)
        several = like_next | np.append(False, like_next[:-1])
        # The first row came with the batch before, which could not yet tell if it was alone.
        if last is not None and not alone:
            several[0] = False
        known = several[-1] or (last is not None and len(keys) == 1 and not alone)
        last, alone = (keys[-1], ids[-1], needed[-1]), not known
        if several.any():
            yield pa.record_batch([pa.array(c[several]) for c in (keys, ids, needed)], _KEYS)


def _neighbours(keys: DataFrame) -> DataFrame:
    """Links between sets that may share as many keys as similar ones do; chains of links join all that do.

    Keys of few sets are counted for each pair.  Any common key that both sets
    have might be shared too, so the pair needs only what those leave open.
    Sets that share nothing but common keys are linked through them.
    """
    for _ in range(2):
        # A set that leaves takes its keys along, so that others may follow.
        enough = keys.groupBy("set_id").agg(F.count("*").alias("n"), F.min("needed").alias("least")).where("n >= least")
        kept = keys.join(enough.select("set_id"), "set_id")
        several = kept.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
        keys = materialize(kept.select("key", "set_id", "needed").join(several, "key"), "jaccard/shared")
    common = F.col("sets") > COMMON_SETS
    bounds = keys.groupBy("set_id").agg(F.min("needed").alias("least"), F.count_if(common).alias("common"))
    bounds = materialize(bounds, "jaccard/bounds")

    rare = keys.where(~common)
    pairs = rare.select("key", F.col("set_id").alias("a")).join(rare.select("key", F.col("set_id").alias("b")), "key").where("a > b")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
    for end in "ab":
        pairs = pairs.join(bounds.select(F.col("set_id").alias(end), F.struct("least", "common").alias(f"of_{end}")), end)
    pairs = pairs.where("n >= greatest(of_a.least, of_b.least) - least(of_a.common, of_b.common)")

    # Of the keys that two sets share, the least common one has all others behind it in both sets.
    order = Window.partitionBy("set_id").orderBy(F.desc("sets"), "key")
    through = keys.where(common).join(bounds.where("common >= least").select("set_id", "least"), "set_id")
    through = through.withColumn("at", F.row_number().over(order)).where("at >= least").select("key", "set_id")
    first = through.groupBy("key").agg(F.min("set_id").alias("first"))
    through = through.join(first, "key").where("set_id <> first").select("set_id", "first")
    return pairs.select("a", "b").union(through).distinct()


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id it is linked to, through any chain of similar sets."""
    sizes, points = np.array([len(s) for s in sets]), np.stack([count_point(s) for s in sets])
    tree, root = CountTree(points, sizes), list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(sets)):
        for j in tree.candidates(points[i], int(sizes[i]), percent).tolist():
            # Each pair once, and only if it can still tell something.
            if j < i and (a := find(i)) != (b := find(j)):
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                if np.count_nonzero(both[1:] == both[:-1]) >= least_overlap(int(sizes[i]), int(sizes[j]), percent):
                    root[max(a, b, key=lambda k: ids[k])] = min(a, b, key=lambda k: ids[k])
    return ids[[find(i) for i in range(len(sets))]]


def _verify(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same ``task``."""
    task, held = None, {}

    def links() -> pa.RecordBatch:
        ids = np.array(sorted(held))
        found = linked_sets(ids, [from_bytes(held[i]) for i in ids.tolist()], percent)
        return pa.record_batch([pa.array(ids), pa.array(found)], ["a", "b"])

    for batch in batches:
        for at, set_id, tokens in zip(*(batch.column(c).to_pylist() for c in ("task", "set_id", "tokens")), strict=True):
            if at != task and held:
                yield links()
                held = {}
            task = at
            held[set_id] = tokens
    if held:
        yield links()


def _near_sets(marks: DataFrame, classes: DataFrame) -> DataFrame:
    """Neighbourhoods of sets (``node``, ``first_doc``, ``root``) from those of their marks."""
    sets = classes.select(F.col("set_id").alias("set"), "first_doc", _mark(F.col("set_id")).alias("node"))
    near = materialize(marks.join(sets, "node").select(F.col("set").alias("node"), "first_doc", F.col("root").alias("group")), "jaccard/near")
    roots = near.groupBy("group").agg(F.min("node").alias("root"))
    return materialize(near.join(roots, "group").select("node", "first_doc", "root"), "jaccard/neighbourhoods")


def _tokens_of(near: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """``set_id`` and ``tokens`` of the sets in ``near``."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_BITS))
    at = near.select((F.pmod(F.xxhash64("first_doc"), F.lit(WANTED_BITS)) + 1).alias("at"))
    # However many documents there are, the bits take 4 MB.
    maps = at.groupBy(F.bitmap_bucket_number("at").alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    wanted = bytearray(WANTED_BITS // 8)
    for number, bits in maps.collect():
        wanted[(number - 1) * len(bits) : number * len(bits)] = bits
    wanted = bytes(wanted)
    tokens = rows.withColumn("bit", bit).mapInArrow(lambda b: _wanted_tokens(b, words, wanted), "first_doc long, set_id long, tokens binary")
    # The hint keeps large token rows out of any broadcast.
    found = near.select("first_doc", F.col("node").alias("set_id")).hint("merge").join(tokens.hint("merge"), ["first_doc", "set_id"])
    return materialize(found.select("set_id", "tokens"), "jaccard/tokens")


def _compared(tasks: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links within each ``task`` of ``tasks`` (``task``, ``set_id``)."""
    members = tasks.hint("merge").join(tokens.hint("merge"), "set_id")
    links = members.select("task", "set_id", "tokens").repartition("task").sortWithinPartitions("task")
    return materialize(links.mapInArrow(lambda b: _verify(b, percent), "a long, b long"), "jaccard/links")


def _linked(near: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Sets (``a``) and the root (``b``) of those they are linked with, from neighbourhoods ``near``.

    A large neighbourhood is cut into blocks.  Each block also holds the
    neighbourhood's root, so what is linked to it is known to be linked across
    blocks.  Only sets that are not are then compared with all other blocks.
    """
    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = near.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    within = F.explode(F.when(F.col("node") == F.col("root"), every).otherwise(F.array("block")))
    tasks = placed.select("root", F.col("node").alias("set_id"), within.alias("block"))
    first = _compared(tasks.select("set_id", F.xxhash64("root", "block").alias("task")), tokens, percent)

    large = placed.where("blocks > 1")
    apart = materialize(
        large.join(first, [large["node"] == first["a"], first["b"] != large["root"]]).select("root", "node", "blocks"), "jaccard/apart"
    )
    if apart.isEmpty():
        return first.where("a <> b").distinct()
    groups = apart.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("groups"))
    group = F.pmod(F.xxhash64("node"), F.col("groups")).cast("int")
    alone = apart.join(groups, "root").select("root", F.col("node").alias("set_id"), group.alias("group"), F.explode(every).alias("block"))
    others = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    rest = large.join(groups, "root").select("root", F.col("node").alias("set_id"), others.alias("group"), "block")
    tasks = alone.union(rest).select("set_id", F.xxhash64("root", "block", "group").alias("task")).distinct()
    links = first.union(_compared(tasks, tokens, percent))
    return connected_components(links).where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by chains of similar documents.

    Two documents are similar when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  Returns a row per row of
    ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.  A text with fewer words is one shingle; a null text, or one
    without words, has none and is linked with nothing.  Other columns are
    ignored, and rows that repeat come back as often.  ``docs`` are read several
    times.
    """
    rows = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id")).withColumn("text", F.col("text").cast("binary"))
    sets = materialize(rows.mapInArrow(lambda b: _sets(b, words), "doc_id long, n_shingles long, set_id long"), "jaccard/sets")
    filled = sets.where("set_id is not null").groupBy("set_id")
    classes = materialize(filled.agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("size")), "jaccard/classes")
    buckets = 1 + (classes.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS
    keys = rows.mapInArrow(lambda b: _dealt_keys(b, words, percent, buckets), "bucket long, packed binary")
    shared = keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_keys, "key long, set_id long, needed int")
    marks = connected_components(_neighbours(materialize(shared, "jaccard/shared")))
    near = _near_sets(marks, classes)

    roots = _linked(near.select("node", "root"), _tokens_of(near, rows, words), percent)
    named = classes.join(roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("root", "set_id").alias("root")
    )
    least = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = materialize(named.join(least, "root").select("set_id", "component_id"), "jaccard/components")
    return (
        sets.select("doc_id", "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
