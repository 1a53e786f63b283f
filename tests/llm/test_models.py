import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import language, likelihood, toxicity
from tickerlake.llm.boosting import BoostedTrees, IsotonicScale
from tickerlake.llm.lattice import Lattice, WordLattices, piece_scores, reweighted
from tickerlake.llm.sentencepieces import model_bytes

# Made-up tongues: words built from each one's own syllables.
TONGUES = {"xa": ("ka", "tor", "mi", "esh"), "xb": ("lou", "ment", "eau", "ci"), "xc": ("gen", "ich", "ver", "ung")}


def sentence(rng, tongue, n):
    return " ".join("".join(rng.choices(TONGUES[tongue], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, t, rng.randint(1, 80)), t) for i, t in enumerate(list(TONGUES) * 60)]
    odd = [(1000, None, "xa"), (1001, "12 34 !?", "xa"), (1002, "", None), (1003, "torkami " * 20_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("other"))
    model = language.fit_documents(docs, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in language.predict_documents(docs, model).collect()}
    right = [found[i].lang_pred == t for i, _, t in rows if i % 4 == 2]
    assert np.mean(right) >= 0.95
    assert np.mean([found[i].rejected for i, _, _ in rows]) < 0.03
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (1000, 1001, 1002)] == [("und", 0.0, True)] * 3
    assert found[1003].lang_pred == "xa" and 0 < found[1003].score <= 1
    nothing = language.fit_documents(docs.limit(0))
    assert language.predict_documents(docs, nothing).select("lang_pred").distinct().collect() == [("und",)]
    assert language.predict_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("unknown", TONGUES)
def test_texts_in_a_language_not_learned_are_rejected(unknown):
    rng = random.Random(4)
    known = [t for t in TONGUES if t != unknown] * 80
    model = language.fit([sentence(rng, t, rng.randint(5, 80)) for t in known], known)
    assert np.mean([model.predict(sentence(rng, unknown, rng.randint(5, 80)))[2] for _ in range(100)]) > 0.9
    assert np.mean([model.predict(sentence(rng, t, rng.randint(5, 80)))[2] for t in known]) < 0.01


def test_all_of_a_long_run_of_letters_counts():
    start, rest = "kator" * 12 + "mika", "gever" * 30
    assert sorted(language.subwords(start + rest)) == sorted(language.subwords(start) + language.subwords(rest))


def test_trees_and_scale_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] < 0.4)).astype(float)
    trees = BoostedTrees().fit(x[:3000], y[:3000], np.ones(3000))
    margins = trees.margins(x[3000:])
    assert ((margins > 0) == y[3000:]).mean() > 0.97
    scale = IsotonicScale(margins, y[3000:], np.ones(1000))
    scores = scale(np.sort(margins))
    assert (np.diff(scores) >= 0).all() and abs(scores.mean() - y[3000:].mean()) < 1e-9


def test_toxic_texts_are_found_by_words_and_beginnings(spark):
    # Insults are invented: a few fixed words, and a stem with many endings.
    rng = random.Random(3)
    insults = ["zorgle", "blatfink"] + [f"snurk{e}" for e in ("a", "el", "ish", "on", "um", "ette")]
    rows, labels = [], []
    for i in range(600):
        words, toxic = sentence(rng, "xa", rng.randint(20, 60)).split(), int(i % 6 == 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, ""), (1002, "z0rgle " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("other"))
    known = spark.createDataFrame(labels + [(1000, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_documents(docs, known, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    held = [(found[i].predicted, y) for i, y in labels if i % 4 == 2]
    assert np.mean([p == y for p, y in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert not found[1000].predicted and not found[1001].predicted and found[1002].predicted
    nothing = toxicity.fit_documents(docs, known.limit(0))
    assert toxicity.score_documents(docs, nothing).agg(F.max("score")).first()[0] == 0
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def every_way(word, scores):
    """Probability of a text by listing all its segmentations."""
    if not word:
        return 1.0
    return sum(math.exp(scores[word[:n]]) * every_way(word[n:], scores) for n in range(1, len(word) + 1) if word[:n] in scores)


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    scores = {p: math.log(0.05 * (i + 1)) for i, p in enumerate(pieces)}
    lattice = Lattice(scores)
    for word in ("a", "abab", "bbabaa"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(every_way("▁" + word, scores))
        uses = {}
        lattice.add_uses(word, 3, uses)
        assert sum(n * len(p) for p, n in uses.items()) == pytest.approx(3 * (len(word) + 1))
    assert Lattice(scores).log_probability("中") < -50


def test_many_words_at_once_give_the_same_sums():
    scores = piece_scores(model_bytes("piece_bpe_32k.model"))
    words = ["the", "a", "", "thereof", "中中", "é½", "naïve.", "x" * 50, "the"]
    one, many, uses = Lattice(scores), WordLattices(scores), {}
    assert many.log_probabilities(words) == pytest.approx([one.log_probability(w) for w in words])
    for n, word in enumerate(words):
        one.add_uses(word, n + 1, uses)
    found = many.expected_uses(words, np.arange(len(words)) + 1)
    assert {p: n for p, n in found.items() if n > 1e-6} == pytest.approx({p: n for p, n in uses.items() if n > 1e-6})


def test_all_pieces_are_found_in_one_look_up():
    many = WordLattices(piece_scores(model_bytes("piece_bpe_32k.model")))
    hashes = np.array([many._hash(p) for p in many.pieces], np.uint64)
    assert many._found(hashes).tolist() == list(range(len(many.pieces)))
    assert (many._found(hashes + np.uint64(1)) == -1).all()


def test_reestimated_pieces_fit_their_words_better():
    scores, words = piece_scores(model_bytes("piece_bpe_32k.model")), {"the": 50, "thereof": 3, "é中": 2}
    before = sum(n * Lattice(scores).log_probability(w) for w, n in words.items())
    uses = {}
    for word, n in words.items():
        Lattice(scores).add_uses(word, n, uses)
    better = Lattice(reweighted(scores, uses))
    assert sum(n * better.log_probability(w) for w, n in words.items()) > before


@pytest.mark.parametrize("common", [3, 1000])
def test_likelihoods_count_every_word(frame, prose, common, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common)
    rows = [(i, prose(i, 5 + i)) for i in range(40)] + [(50, None), (51, ""), (52, "Unseen ÜBER word " * 3000), (53, "a"), (53, "a")]
    learned = {i for i, _ in rows if i % 7 != 2 and i < 52}
    tokens = [(i, [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None]) for i, t in rows]
    counts = Counter(w for i, words in tokens if i in learned for w in words)
    total = counts.total()
    found = likelihood.score_documents(frame(rows), model_bytes("piece_bpe_32k.model"), F.expr("doc_id % 7 <> 2 and doc_id < 52"))
    found = found.orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row, (doc_id, words) in zip(found, tokens, strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (doc_id, len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_likelihoods_without_anything_to_learn(frame):
    model = model_bytes("piece_bpe_32k.model")
    row = likelihood.score_documents(frame([(1, "a b")]), model, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert likelihood.score_documents(frame([]), model).count() == 0
