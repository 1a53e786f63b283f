"""How likely texts are under models learned from the corpus.

The model proper writes words with the pieces of an existing vocabulary and
sums over all segmentations; piece weights are re-estimated from the corpus by
expectation maximisation over its distinct words.  A smoothed word-frequency
model stands beside it for comparison.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.lattice import WordLattices, piece_scores, reweighted
from tickerlake.session import materialize

#: Most frequent words that every task holds; counts of others are joined.
COMMON_WORDS, COMMON_BYTES = 150_000, 64
ROUNDS = 2
#: Distinct words that a task counts before it passes the counts on, and bytes of text that may hold them.
HELD_WORDS, HELD_TEXT = 500_000, 128 << 20


def words_of(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word comes in a task's texts, and how often where it may be learned."""
    held: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

    def counted() -> Iterator[pa.RecordBatch]:
        for learned, words in held.items():
            learned_n = list(words.values()) if learned else [0] * len(words)
            yield pa.record_batch([pa.array(list(words), pa.binary()), pa.array(learned_n, pa.int64())], ["word", "n"])
            words.clear()

    read = 0
    for batch in slices(batches, "text"):
        for text, learned in zip(batch.column("text").to_pylist(), batch.column("learned").to_pylist(), strict=True):
            held[bool(learned)].update(words_of(text))
            read += len(text)
        if sum(map(len, held.values())) > HELD_WORDS or read > HELD_TEXT:
            yield from counted()
            read = 0
    yield from counted()


def _expected(batches: Iterable[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    lattices, uses = WordLattices(scores), Counter()
    for batch in batches:
        words = [w.decode(errors="replace") for w in batch.column("word").to_pylist()]
        uses.update(lattices.expected_uses(words, batch.column("n").to_numpy()))
    yield pa.record_batch([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.float64())], ["piece", "uses"])


def _chances(batches: Iterable[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    lattices = WordLattices(scores)
    for batch in batches:
        words = [w.decode(errors="replace") for w in batch.column("word").to_pylist()]
        chances = pa.array(lattices.log_probabilities(words) / math.log(10))
        yield pa.record_batch([batch.column("word"), batch.column("n"), chances], ["word", "n", "chance"])


def fit_pieces(words: DataFrame, scores: dict[str, float], texts: int, rounds: int = ROUNDS) -> tuple[dict[str, float], float]:
    """Piece weights that suit ``words`` (``word``, ``n``), and the log probability that a text ends."""
    end = 0.0
    for _ in range(rounds):
        found = words.where("n > 0").mapInArrow(lambda b, s=scores: _expected(b, s), "piece string, uses double")
        # At most one row for each piece of the vocabulary comes back here.
        uses = {r["piece"]: r["uses"] for r in found.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
        scores = reweighted(scores, uses)
        end = math.log((texts + 1) / (texts + 1 + sum(uses.values())))
    going_on = math.log1p(-math.exp(end)) if end else 0.0
    return {p: s + going_on for p, s in scores.items()}, end


def common_words(words: DataFrame) -> DataFrame:
    """The most frequent of ``words`` (``word``, ``n``): about ``COMMON_WORDS``, and short ones only.

    A count that few words exceed is found first, so that tasks send nothing else.
    """
    total = words.count()
    short = words.where(F.length("word") <= COMMON_BYTES)
    if total <= COMMON_WORDS:
        return short
    share = COMMON_WORDS / total
    return short.where(F.col("n") > words.approxQuantile("n", [1 - share], share / 5)[0])


def _score(batches: Iterable[pa.RecordBatch], common: dict[bytes, tuple[int, float]]) -> Iterator[pa.RecordBatch]:
    """Sums over the common words of each text, and its other words with their counts."""
    part, row = TaskContext.get().partitionId() << 40, 0
    known = {w: (n > 0, math.log10(n + 1), chance) for w, (n, chance) in common.items()}
    schema = pa.schema(
        {
            "row": pa.int64(),
            "doc_id": pa.int64(),
            "n_tokens": pa.int64(),
            "n_known": pa.int64(),
            "log_counts": pa.float64(),
            "score": pa.float64(),
            "rare": pa.map_(pa.binary(), pa.int64()),
        }
    )
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            uses, n_known, counts, score, rare = Counter(words_of(text)), 0, 0.0, 0.0, []
            for word, n in uses.items():
                if (found := known.get(word)) is None:
                    rare.append((word, n))
                else:
                    n_known += n * found[0]
                    counts += n * found[1]
                    score += n * found[2]
            rows.append((part + row, doc_id, uses.total() + 1, n_known, counts, score, rare))
            row += 1
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def score_documents(docs: DataFrame, model: bytes, learn_from: Column | None = None) -> DataFrame:
    """Log10 likelihood of every whole text of ``docs`` (``doc_id``, ``text``).

    ``model`` is a SentencePiece model whose pieces and scores are the starting
    point; ``learn_from`` limits the rows that are learned from.  Tokens are the
    text's words and one end.  Returns doc_id, n_tokens, n_known (tokens met
    while learning), train_tokens, base_score (smoothed word frequencies) and
    score (all segmentations into pieces).  A null or empty text is only an
    end; rows that repeat are scored each; other columns are ignored; without
    any row to learn from, the vocabulary's own scores count.
    """
    rows = texts_of(
        docs,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.lit(True) if learn_from is None else learn_from, F.lit(False)).alias("learned"),
    ).withColumn("text", F.col("text").cast("binary"))
    counts = rows.select("text", "learned").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(counts, "likelihood/words")
    texts = rows.where("learned").count()
    totals = words.where("n > 0").agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    train_tokens, vocabulary = totals["n"] + texts, totals["distinct"] + (texts > 0)

    scores, end = fit_pieces(words, piece_scores(model), texts)
    chances = words.mapInArrow(lambda b: _chances(b, scores), "word binary, n long, chance double")
    words = materialize(chances, "likelihood/chances")
    common = {bytes(r["word"]): (r["n"], r["chance"]) for r in common_words(words).collect()}
    held = docs.sparkSession.sparkContext.broadcast(common)
    scored = materialize(
        rows.select("doc_id", "text").mapInArrow(
            lambda b: _score(b, held.value),
            "row long, doc_id long, n_tokens long, n_known long, log_counts double, score double, rare map<binary,bigint>",
        ),
        "likelihood/scored",
    )
    rare = scored.select("row", F.explode("rare").alias("word", "uses")).join(words, "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("uses")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("rare_counts"),
        F.sum(F.col("uses") * F.col("chance")).alias("rare_score"),
    )
    found = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["rare_known", "rare_counts", "rare_score"])
    base = F.col("log_counts") + F.col("rare_counts") + math.log10(texts + 1)
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known") + int(texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * math.log10(train_tokens + vocabulary + 1)).alias("base_score"),
        (F.col("score") + F.col("rare_score") + end / math.log(10)).alias("score"),
    )
