"""Grouping the spelling variants of a corpus's words.

Words are counted over all texts.  Those of one length are dealt to cells by a
k-d tree over their letter counts (see ``letter_tree``), and every word visits
the cells that one edit can reach.  Within a cell a tree of its own finds the
candidates, whose letters are then compared.  A rare word's form is its
commonest neighbour, and forms are followed to the root of each group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.letter_tree import Coordinates, Tree, WordIndex, letters
from tickerlake.session import materialize

# One byte per character: A-Z become a-z, these and U+00C0 to U+00FF stay, all others separate words.
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: Bytes of distinct words that a task counts before it hands them on.
COUNTED_BYTES, WORD_OVERHEAD = 32 << 20, 100
#: Words and bytes of words that a cell holds, as far as the sample tells.
CELL_WORDS, CELL_BYTES = 50_000, 16 << 20
#: Bytes of words that the cells are fitted to.  They only even out the cells.
SAMPLE_BYTES = 2 << 20


def text_words(text: str) -> list[bytes]:
    """The words of a text in order, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, least: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``least`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = Counter(), 0

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                found = Counter([w for w in text_words(text.as_py()) if len(w) >= least])
                held += sum(len(w) + WORD_OVERHEAD for w in found if w not in counts)
                counts.update(found)
                if held > COUNTED_BYTES:
                    yield flush()
                    counts, held = Counter(), 0
        yield flush()

    return texts_of(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Cells:
    """Where words of each length live, and which cells their neighbours can live in."""

    def __init__(self, sample: dict[int, list[str]], depths: dict[int, int]):
        self._fitted = {}
        for length, words in sample.items():
            rows = letters(words, length)
            coordinates = Coordinates(rows)
            self._fitted[length] = coordinates, Tree(coordinates.codes(rows), depths[length])

    def visits(self, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cells that words (as letters) enter among those of ``length``: position, cell, and whether it is home.

        Words of the same length visit only cells after their own, so that two words meet once.
        """
        position, same = np.arange(len(rows)), rows.shape[1] == length
        if length not in self._fitted:
            return position, np.zeros(len(rows), np.int64), np.full(len(rows), same)
        coordinates, tree = self._fitted[length]
        codes = coordinates.codes(rows)
        position, cell = tree.reach(codes, 1, int(same))
        if not same:
            return position, cell, np.zeros(len(cell), bool)
        home = tree.leaves(codes)[position]
        later = cell >= home
        return position[later], cell[later], (cell == home)[later]


def fit_cells(words: DataFrame) -> Cells:
    """Cells for the lengths that have too many words for one; the sample is bounded in bytes."""
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n"))
    large = lengths.where((F.col("n") > CELL_WORDS) | (F.col("n") * F.col("length") > CELL_BYTES)).collect()
    depths = {r.length: (int(max(r.n / CELL_WORDS, r.n * r.length / CELL_BYTES)) - 1).bit_length() for r in large}
    total = sum(r.n * r.length for r in large)
    if not total:
        return Cells({}, {})
    share = int(min(1.0, SAMPLE_BYTES / total) * 1_000_000)
    chosen = words.where(F.length("word").isin(list(depths)) & (F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share))
    sample = {length: [] for length in depths}
    for row in chosen.select("word").toLocalIterator():
        sample[len(row.word)].append(row.word)
    return Cells({k: v for k, v in sample.items() if v}, depths)


def _deal(cells: Cells):
    """Copy words to their own cell and to those they visit."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            words = batch.column("word").to_pylist()
            by_length: dict[int, list[int]] = {}
            for i, word in enumerate(words):
                by_length.setdefault(len(word), []).append(i)
            for own, held in by_length.items():
                rows, place = letters([words[i] for i in held], own), np.array(held)
                for length in (own, own + 1):
                    position, cell, home = cells.visits(rows, length)
                    taken = batch.take(pa.array(place[position]))
                    columns = [pa.array(np.full(len(cell), length, np.int32)), pa.array(cell), pa.array(home), *taken.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["length", "cell", "home", "word", "n"])

    return deal


class _Neighbours:
    """Per word of a cell: how many near words it has met, and the commonest of them."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        self._n, self._words = n, words
        # Ranks by falling count, ties in code-point order, so that the least is the best.
        self._order = np.lexsort((words, -n))
        self._rank = np.empty(len(n), np.int64)
        self._rank[self._order] = np.arange(len(n))
        self._met, self._best = np.zeros(len(n), np.int64), np.full(len(n), len(n))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for one, other in ((a, b), (b, a)):
            np.add.at(self._met, one, 1)
            np.minimum.at(self._best, one, self._rank[other])

    def table(self) -> pa.Table:
        with_any = np.flatnonzero(self._met)
        best = self._order[self._best[with_any]]
        columns = [self._words[with_any], self._met[with_any], self._words[best], self._n[best]]
        return pa.table(dict(zip(("word", "n_near", "form", "form_n"), map(pa.array, columns), strict=True)), schema=_NEAR)


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def _meet(cell: pa.Table) -> pa.Table:
    """Near pairs of a cell: words at home with each other, and with visitors."""
    home = cell.column("home").to_numpy()
    words = np.array(cell.column("word").to_pylist(), object)
    length, sizes = cell.column("length")[0].as_py(), np.fromiter(map(len, words), np.int64, len(words))
    at_home = np.flatnonzero(home)
    found = _Neighbours(words, cell.column("n").to_numpy())
    if len(at_home):
        rows = letters(words[at_home].tolist(), length)
        index = WordIndex(rows, Coordinates(rows[:: len(rows) // 5000 + 1]))
        for a, b in index.near(rows):
            found.add(at_home[a[a < b]], at_home[b[a < b]])
        for size in (length, length - 1):
            visitors = np.flatnonzero(~home & (sizes == size))
            if len(visitors):
                for a, b in index.near(letters(words[visitors].tolist(), size)):
                    found.add(visitors[a], at_home[b])
    return found.table()


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with others one edit apart: n_near, and the commonest as form and form_n."""
    dealt = words.select("word", "n").mapInArrow(_deal(fit_cells(words)), "length int, cell long, home boolean, word string, n long")
    met = dealt.groupBy("length", "cell").applyInArrow(_meet, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("fewer"), "form")).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.fewer")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each of ``forms`` (``word``, ``form``) leads to.

    Every turn doubles the steps taken.  Counts rise at each step, so there are no circles.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling/links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.select("word", "root").join(onward, "root", "left"), "spelling/links")
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of ``docs`` (``text``) with the commoner word each is a variant of.

    A word is a run of letters (A-Z lower-cased, U+00C0 to U+00FF) with at least
    ``least`` letters and ``min_count`` occurrences.  Near words differ by one
    letter put in, left out or replaced.  Returns word, n, n_near, form and form_n
    (the commonest near word, ties in code-point order, if ``ratio`` times as
    common), and root: where forms lead in the end, or the word itself.

    Null and empty texts have no words; repeated rows count each time; other
    columns are ignored; without words there are no rows.
    """
    words = materialize(word_counts(docs, least).where(F.col("n") >= min_count), "spelling/words")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = found.select(
        "word",
        F.when(is_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    found = materialize(found, "spelling/forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
