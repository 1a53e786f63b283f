"""Drawing documents that resemble a target text collection.

After data selection by importance resampling (Xie et al., 2023): word runs are
hashed into buckets, a bucket's gain is the log ratio of its share in the target
to its share in the corpus, and a document's weight is the sum of its gains.
Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.radix_sort import with_rank
from tickerlake.session import materialize

# Letters and digits of ASCII, upper case folded, and all bytes of other characters stay.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words of a UTF-8 text, and its number of words."""
    words = text.translate(_WORD_BYTES).split()
    runs = [np.fromiter(map(zlib.crc32, words), np.uint32, len(words))]
    for size in range(2, longest + 1):
        joined = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        runs.append(np.fromiter(map(zlib.crc32, joined), np.uint32, len(joined)))
    return np.concatenate(runs) % np.uint32(buckets), len(words)


def _counts(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per bucket that a task has met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    return count


def _texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Whole texts as UTF-8 bytes."""
    return texts_of(docs, *columns).withColumn("text", F.encode("text", "UTF-8"))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""
    found = _texts(docs).mapInArrow(_counts(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in ``target`` and ``corpus``, rounded down."""
    n, held, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = [(t + 1.0) * (held + n) / ((s + 1.0) * (wanted + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (weight with Gumbel noise) of every text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, noise in zip(batch.column("text"), batch.column("noise").to_pylist(), strict=True):
                found, n_words = feature_buckets(text.as_py(), longest, len(gains))
                weight = int(gains[found].sum())
                gumbel = math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
                rows.append((n_words, len(found), weight, weight + gumbel))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("noise")
    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return _texts(docs, F.col("doc_id").cast("long").alias("doc_id"), noise).mapInArrow(score, schema)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, favouring those like ``target``.

    Both tables have a ``text``, and ``docs`` a ``doc_id``.  Features are the runs
    of 1 to ``longest`` words, with repeats; words are runs of ASCII letters and
    digits and of all other characters, A-Z lower-cased.  Returns a row per row
    of ``docs``: doc_id, n_features, weight, score, and rank from 1 by falling
    score (ties to the smaller doc_id), null if not drawn.

    Null and empty texts have no features and weight 0, and are never drawn.
    Repeated rows are scored each by itself.  Other columns are ignored, and
    empty tables give no rows or, for the target, no preference but by rarity.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(score_documents(docs, gains, longest, seed), "importance/scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    # Keys sort upwards, so the score is negated; its noise keeps it far from a long's limits.
    falling = scored.where(eligible).select(*columns, (-F.col("score")).alias("falling"))
    ranked = with_rank(falling.withColumn("id", F.coalesce("doc_id", F.lit(0))), ["falling", "id"])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    rest = scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank).unionByName(rest)
