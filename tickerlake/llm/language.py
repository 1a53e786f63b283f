"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its words' letter groups, and a linear
softmax over that mean gives the languages.  Both are fitted together by
stochastic gradient descent on stretches of labelled texts, long and short.
Scores are calibrated on texts that the fit did not see.  The same texts, taken
whole, show how far the best language usually leads; a text where it leads by
much less is in none of the languages and rejected.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.word_table import WordTable, once_per_worker

UNDETERMINED = "und"
BUCKETS, WIDTH, GROUPS = 1 << 16, 16, (2, 3, 4)
#: Letters of a part; longer runs, as in scripts without spaces, are cut into such parts.
PART = 64
EPOCHS, BATCH, STEP = 4, 128, 0.3
#: Part of the usual lead below which a text counts as in no known language.
LEAST_LEAD = 0.4

_WORDS = re.compile(r"[^\W\d_]+")


def subwords(word: str) -> list[int]:
    """Hash buckets of a lower-cased word's letter groups and of the word itself, part by part."""
    buckets = []
    for first in range(0, len(word), PART):
        marked = f"<{word[first : first + PART].lower()}>"
        found = {marked[i : i + n] for n in GROUPS for i in range(len(marked) - n + 1)} | {marked}
        buckets += [zlib.crc32(x.encode()) % BUCKETS for x in found]
    return buckets


@dataclass
class LanguageModel:
    """Scores per bucket and language, with calibration."""

    languages: list[str]
    bucket_scores: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def __post_init__(self) -> None:
        self._words = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}

    def _describe(self, words: list[str]) -> np.ndarray:
        """Summed scores and number of each word's subwords; nothing for words without letters."""
        found = [subwords(w) if w.isalpha() or any(c.isalpha() for c in w) else [] for w in words]
        sizes = np.array([len(b) for b in found])
        out = np.zeros((len(words), len(self.languages) + 1))
        if sizes.any():
            filled, buckets = np.flatnonzero(sizes), np.array([b for bs in found for b in bs])
            starts = np.cumsum(sizes[filled]) - sizes[filled]
            out[filled, :-1] = np.add.reduceat(self.bucket_scores[buckets], starts)
        out[:, -1] = sizes
        return out

    def margins(self, text: str) -> np.ndarray | None:
        """Scores of the languages for a text; none if it has no letters."""
        if self._words is None:
            self._words = WordTable(len(self.languages) + 1, self._describe)
        words = _WORDS.findall(text)
        total = self._words(words).sum(axis=0, dtype=float) if words and self.languages else np.zeros(1)
        return total[:-1] / total[-1] if total[-1] else None

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its calibrated probability, and whether it is to be rejected."""
        margins = self.margins(text)
        if margins is None:
            return UNDETERMINED, 0.0, True
        chances = softmax(margins[None] * self.sharpness)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(lead(margins) < self.reject_below)


def lead(margins: np.ndarray) -> float:
    """How far the best language is above the mean of all.

    Subwords that were never learned say nothing, so they lower it, while the
    chances of the languages can still favour one of them.
    """
    return float(margins.max() - margins.mean())


def softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _stretches(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[list[str]], np.ndarray]:
    """Each text cut, from start to end, into stretches of 1 to 64 words."""
    parts, of = [], []
    for text, label in zip(texts, labels, strict=True):
        words, at = _WORDS.findall(text), 0
        while at < len(words):
            size = int(2 ** rng.uniform(0, 6))
            parts.append(words[at : at + size])
            of.append(label)
            at += size
    return parts, np.array(of, np.int64)


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit a model to whole labelled texts; a fifth of them only calibrates it."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    rng = np.random.default_rng(seed)
    targets = np.searchsorted(languages, labels)
    held = rng.random(len(texts)) < 0.2
    parts, of = _stretches([t for t, h in zip(texts, held, strict=True) if not h], targets[~held], rng)
    table = {w: np.array(subwords(w)) for w in {w for p in parts for w in p}}

    # Buckets start at zero, so that those never seen say nothing.
    embeddings, weights = np.zeros((BUCKETS, WIDTH)), rng.normal(0, 0.3, (WIDTH, len(languages)))
    seen = np.full(BUCKETS, 1e-8), np.full(weights.shape, 1e-8)
    for _ in range(EPOCHS):
        order = rng.permutation(len(parts))
        for first in range(0, len(order), BATCH):
            chosen = order[first : first + BATCH]
            groups = [np.concatenate([table[w] for w in parts[i]]) for i in chosen]
            sizes = np.array([len(g) for g in groups])
            buckets, of_row = np.concatenate(groups), np.repeat(np.arange(len(chosen)), sizes)
            starts = np.cumsum(sizes) - sizes
            means = np.add.reduceat(embeddings[buckets], starts) / sizes[:, None]
            error = softmax(means @ weights)
            error[np.arange(len(chosen)), of[chosen]] -= 1
            slope = (error @ weights.T) / sizes[:, None]
            touched, at = np.unique(buckets, return_inverse=True)
            for_bucket = np.stack([np.bincount(at, slope[of_row, k], len(touched)) for k in range(WIDTH)], axis=1)
            for_weights = means.T @ error / len(chosen)
            seen[0][touched] += (for_bucket**2).mean(axis=1)
            seen[1][:] += for_weights**2
            embeddings[touched] -= STEP * for_bucket / np.sqrt(seen[0][touched])[:, None]
            weights -= STEP * for_weights / np.sqrt(seen[1])
    model = LanguageModel(languages, embeddings @ weights)
    _calibrate(model, [t for t, h in zip(texts, held, strict=True) if h], targets[held], rng)
    return model


def _calibrate(model: LanguageModel, texts: list[str], targets: np.ndarray, rng: np.random.Generator) -> None:
    """Set the sharpness that makes scores probabilities, and the lead to reject below."""
    whole = [(m, t) for text, t in zip(texts, targets, strict=True) if (m := model.margins(text)) is not None]
    leads = [lead(m) for m, t in whole if m.argmax() == t]
    if leads:
        model.reject_below = LEAST_LEAD * float(np.median(leads))
    parts, of = _stretches(texts, targets, rng)
    scored = [(m, t) for p, t in zip(parts, of, strict=True) if (m := model.margins(" ".join(p))) is not None]
    if not scored:
        return
    margins, of = np.stack([m for m, _ in scored]), np.array([t for _, t in scored])
    rows = np.arange(len(of))
    model.sharpness = float(
        min(2.0 ** np.arange(-4, 4.5, 0.5), key=lambda s: -np.log(softmax(margins * s)[rows, of] + 1e-12).mean())
    )


def fit_documents(docs: DataFrame, learn_from: Column | None = None, per_language: int = 400) -> LanguageModel:
    """Fit a model to about ``per_language`` whole texts of each ``lang`` in ``docs``.

    ``learn_from`` limits the rows that may be learned from.  Rows without text
    or language teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    # A row is taken by its hash, so that the same rows teach the model every time.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    rows = labelled.where(drawn < share[F.col("lang")]).select("doc_id", "text", "lang").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, lang_pred, score (the calibrated probability) and rejected.
    A null text, or one without letters, is ``und`` with score 0 and rejected;
    so is every text if the model learned no language.  Rows that repeat come
    back as often; other columns are ignored.
    """

    key = uuid.uuid4().hex

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = once_per_worker(key, lambda: model)
        for batch in slices(batches, "text"):
            found = [held.predict(t) for t in batch.column("text").to_pylist()]
            languages, scores, rejected = zip(*found, strict=True)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(languages), pa.array(scores), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
