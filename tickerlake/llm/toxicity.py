"""Toxicity scores from boosted trees over a few dense features of a text.

Words and word beginnings that mark toxic texts are learned from labelled rows.
A text is then described by how densely it uses them, how near they stand to a
word for "you", and how it uses capitals, punctuation and disguised letters.
Trees score these features, and isotonic calibration turns margins into
probabilities.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.boosting import BoostedTrees, IsotonicScale
from tickerlake.llm.word_table import WordTable, once_per_worker

#: Words that address someone, in the languages we meet most.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch usted ustedes ti tus você".split()
)
#: Characters written for letters to disguise a word.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
#: Words between a marked word and a word for "you" that count as near.
NEAR = 4
BEGINNINGS = (4, 5, 6, 7)
#: A term marks toxicity from this many texts and this log-likelihood ratio on.
LEAST_TEXTS, LEAST_EVIDENCE = 4, 18.0
FOLDS = 4

_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_REPEATED = re.compile(r"(.)\1\1")

WORD_FIELDS = ("weight", "stem", "disguised", "you", "letters", "capitals", "shouted", "marks", "calls", "odd", "length")


def terms(word: str) -> list[str]:
    """A word as the lexicon knows it, and its beginnings (ended by ``*``)."""
    found = _LETTERS.search(word.lower())
    if not found:
        return []
    plain = found[0]
    return [plain, *(f"{plain[:n]}*" for n in BEGINNINGS if len(plain) > n)]


class FeatureMaker:
    """Turns texts into feature rows, given the weights of marked terms."""

    def __init__(self, lexicon: dict[str, float]):
        self._lexicon, self._table = lexicon, WordTable(len(WORD_FIELDS), lambda words: np.array([self._describe(w) for w in words], np.float32))

    def _describe(self, word: str) -> tuple[float, ...]:
        whole, *beginnings = terms(word) or [""]
        weigh = self._lexicon.get
        letters = sum(c.isalpha() for c in word)
        capitals = sum(c.isupper() for c in word)
        core = word.strip(".,;:!?\"'()")
        clear = core.lower().translate(DISGUISE)
        hidden = core.lower() != clear and any(c.isalpha() for c in core)
        return (
            weigh(whole, 0.0),
            max((weigh(b, 0.0) for b in beginnings), default=0.0),
            weigh(clear, 0.0) if hidden else 0.0,
            whole in SECOND_PERSON,
            letters,
            capitals,
            letters > 2 and capitals == letters,
            sum(not c.isalnum() for c in word),
            word.count("!") + word.count("?"),
            hidden or bool(_REPEATED.search(word)),
            len(word),
        )

    def __call__(self, text: str) -> np.ndarray:
        """Counts and rates of one text."""
        words = text.split()
        if not words:
            return np.zeros(16)
        table = self._table(words)
        weight, stem, disguised, you = table[:, :4].T
        sums = table.sum(axis=0, dtype=float)
        marked = np.maximum(np.maximum(weight, stem), disguised)
        hits, near = np.flatnonzero(marked), np.flatnonzero(you)
        close = 0
        if len(hits) and len(near):
            at = np.searchsorted(near, hits)
            before, after = near[np.maximum(at - 1, 0)], near[np.minimum(at, len(near) - 1)]
            close = int((np.minimum(abs(hits - before), abs(hits - after)) <= NEAR).sum())
        n, letters, length = len(words), max(1.0, sums[4]), max(1.0, sums[10])
        return np.array(
            [
                marked.max(),
                marked.sum(),
                np.count_nonzero(weight),
                np.count_nonzero(weight) / n,
                np.count_nonzero(stem),
                np.count_nonzero(stem) / n,
                np.count_nonzero(disguised),
                close,
                close / n,
                sums[3] / n,
                sums[5] / letters,
                sums[6] / n,
                sums[7] / length,
                sums[8] / length,
                sums[9] / n,
                np.log1p(n),
            ]
        )


def learn_lexicon(uses: dict[str, np.ndarray], texts: np.ndarray) -> dict[str, float]:
    """Log odds of terms that mark toxic texts beyond doubt.

    ``uses`` has the clean and toxic texts that hold each term, ``texts`` their totals.
    """
    found = {}
    for term, (clean, toxic) in uses.items():
        n = clean + toxic
        if toxic < LEAST_TEXTS or toxic * texts[0] <= clean * texts[1]:
            continue
        share, base = toxic / n, texts[1] / texts.sum()
        evidence = 2 * toxic * np.log(share / base)
        if clean:
            evidence += 2 * clean * np.log((1 - share) / (1 - base))
        if evidence >= LEAST_EVIDENCE:
            found[term] = float(np.log((toxic + 0.5) * texts[0] / ((clean + 0.5) * texts[1])))
    return found


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without any, every text scores ``share``."""

    lexicon: dict[str, float] = field(default_factory=dict)
    trees: BoostedTrees | None = None
    scale: IsotonicScale | None = None
    share: float = 0.0

    def scores(self, texts: list[str], features: FeatureMaker) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.share)
        return self.scale(self.trees.margins(np.stack([features(t) for t in texts])))


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fit to labelled texts; ``weights`` undo how classes were sampled.

    Trees learn from features whose lexicon never saw the text at hand, and
    calibration uses margins of trees that never did.
    """
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(share=float(labels.mean()) if len(labels) else 0.0)
    fold = np.arange(len(texts)) % FOLDS
    # Only terms of toxic texts can mark toxicity, so only they are counted.
    uses: dict[str, np.ndarray] = {}
    for wanted in (1, 0):
        for i in np.flatnonzero(labels == wanted):
            for term in {t for w in set(texts[i].split()) for t in terms(w)}:
                if wanted and term not in uses:
                    uses[term] = np.zeros((FOLDS, 2), np.int32)
                if term in uses:
                    uses[term][fold[i], wanted] += 1
        uses = {t: n for t, n in uses.items() if n[:, 1].sum() >= LEAST_TEXTS}
    texts_in = np.stack([np.bincount(fold[labels == y], minlength=FOLDS) for y in (0, 1)], axis=1)
    features = np.zeros((len(texts), 16))
    for k in range(FOLDS):
        others = np.arange(FOLDS) != k
        maker = FeatureMaker(learn_lexicon({t: n[others].sum(axis=0) for t, n in uses.items()}, texts_in[others].sum(axis=0)))
        for i in np.flatnonzero(fold == k):
            features[i] = maker(texts[i])
    margins = np.zeros(len(texts))
    for k in range(FOLDS):
        use = fold != k
        margins[~use] = BoostedTrees().fit(features[use], labels[use], weights[use]).margins(features[~use])
    return ToxicityModel(
        learn_lexicon({t: n.sum(axis=0) for t, n in uses.items()}, texts_in.sum(axis=0)),
        BoostedTrees().fit(features, labels, weights),
        IsotonicScale(margins, labels, weights),
    )


def fit_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, per_class: int = 2500) -> ToxicityModel:
    """Fit a model to about ``per_class`` whole texts of either value of ``labels.toxic``.

    ``labels`` has ``doc_id`` and ``toxic``; ``learn_from`` limits the rows of
    ``docs`` that may be learned from.  Rows without text or label teach nothing.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    usable = docs.where(F.col("text").isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    labelled = usable.select("doc_id").join(known, "doc_id")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    # A row is taken by its hash, so that the same rows teach the model every time.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = {k: min(1.0, per_class / n) for k, n in counts.items()}
    wanted = F.when(F.col("toxic") == 1, F.lit(share.get(1, 0.0))).otherwise(F.lit(share.get(0, 0.0)))
    # The sample has a fixed size, so its ids go to where the texts are.
    sample = F.broadcast(labelled.where(drawn < wanted))
    rows = usable.select("doc_id", "text").join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["text"]))
    # Copies of a text are no further evidence for the words it holds.
    rows = list({r["text"].lower(): r for r in rows}.values())
    weights = np.array([1 / share[r["toxic"]] for r in rows])
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows]), weights * len(rows) / max(1e-9, weights.sum()))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, score (the calibrated probability of toxicity) and
    predicted, 1 from ``threshold`` on.  A null or empty text is scored like
    one without any word.  Rows that repeat come back as often; other columns
    are ignored.
    """

    key = uuid.uuid4().hex

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = once_per_worker(key, lambda: FeatureMaker(model.lexicon))
        for batch in slices(batches, "text"):
            scores = np.clip(model.scores(batch.column("text").to_pylist(), features), 0.0, 1.0)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    rows = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")
