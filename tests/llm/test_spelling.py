"""Spelling variants against comparing all words, also where they fill several cells."""

import random
import re
from collections import Counter

import pytest

from tickerlake.llm import spelling
from tickerlake.llm.spelling import spelling_variants


def edits(word, alphabet):
    """All texts one edit away from ``word``."""
    shorter = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    return (shorter | replaced | longer) - {word}


def variants(texts, least, ratio):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= least}
    alphabet, near, forms = set("".join(words)), {}, {}
    for w, n in words.items():
        near[w] = edits(w, alphabet) & words.keys()
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= ratio * n:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w, ""), root(w), n, len(near[w]), words.get(forms.get(w), 0)) for w, n in words.items())


def rows(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def misspelt_texts(seed, count):
    """Made up for the test: words, some common, with random edits in them."""
    rng = random.Random(seed)
    letters = "aeinorst" + "éç"
    words = ["".join(rng.choices(letters, k=rng.randrange(5, 10))) for _ in range(60)]
    words += ["".join(rng.choices(letters, k=6)) for _ in range(count)]
    for w in words[:60]:
        words += [w] * rng.choice((1, 20, 300)) + rng.choices(sorted(edits(w, letters)), k=15) * 2
    rng.shuffle(words)
    return [rng.choice((" ", "-", "×1 ")).join(words[i : i + 50]).title() for i in range(0, len(words), 50)]


def test_variants_equal_comparing_all_words(frame):
    texts = [*misspelt_texts(1, 500), None, "", "ab" * 40_000, "ab" * 40_000 + "c", "ab" * 40_000 + " " + "ab" * 40_000 + "c"]
    found = spelling_variants(frame(list(enumerate(texts))), least=5, ratio=3)
    long = [r for r in rows(found) if len(r[0]) > 1000]
    assert [(len(r[0]), r[3], r[4]) for r in long] == [(80_000, 2, 1), (80_001, 2, 1)]
    assert [r for r in rows(found) if len(r[0]) < 1000] == variants(texts[:-3], 5, 3)


@pytest.mark.parametrize("sample", [1 << 20, 500])
def test_words_in_many_cells_meet(frame, monkeypatch, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)
    monkeypatch.setattr(spelling, "SAMPLE_BYTES", sample)
    texts = misspelt_texts(2, 4000)
    assert rows(spelling_variants(frame(list(enumerate(texts))), least=5, ratio=2)) == variants(texts, 5, 2)


def test_forms_lead_to_the_last(frame):
    text = "abcdefg " * 2 + "abcdefgh " * 20 + "abcdefghi " * 200 + "abcdefghij " * 2000
    found = {r.word: r.root for r in spelling_variants(frame([(1, text)])).collect()}
    assert set(found.values()) == {"abcdefghij"} and len(found) == 4


def test_no_words(frame):
    assert spelling_variants(frame([])).count() == spelling_variants(frame([(1, "one two")])).count() == 0
