from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tickerlake.llm import jaccard_join
from tickerlake.llm.components import connected_components
from tickerlake.llm.jaccard_join import GroupKeys, jaccard_components
from tickerlake.session import shared_dir


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def expected(rows, words, percent):
    """Every pair compared, word by word."""
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    ids, roots = [r[0] for r in rows], components(len(rows), links)
    least = {}
    for i, r in zip(ids, roots, strict=True):
        least[r] = min(i, least.get(r, i))
    return {(i, len(s), least[r]) for i, s, r in zip(ids, sets, roots, strict=True)}


@pytest.fixture(scope="module")
def edited():
    """Made-up families of texts, each a chain of small edits, and a passage that all share."""
    rng = np.random.default_rng(4)
    rows = [(1000, None), (1001, ""), (1002, " \n "), (1003, "One two"), (1004, "one TWO"), (1005, "one two three")]
    passage = [f"shared{i}" for i in range(20)]
    for family in range(6):
        words = [f"w{x}" for x in rng.integers(0, 5000, 40 + 40 * family)]
        for _ in range(12):
            words = list(words)
            for _ in range(rng.integers(0, 3)):
                words[rng.integers(len(words))] = f"e{rng.integers(10**6)}"
            rows.append((len(rows), " ".join(words + passage)))
    return rows + [(2000, rows[10][1]), (2001, rows[10][1].upper())]


@pytest.mark.parametrize(("words", "percent", "block"), [(5, 80, 2000), (4, 85, 5)])
def test_components_equal_comparing_every_pair(frame, edited, words, percent, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    found = jaccard_components(frame(edited), words, percent).collect()
    assert len(found) == len(edited)
    assert {tuple(r) for r in found} == expected(edited, words, percent)


def test_empty_table_and_repeated_rows(frame, prose):
    assert jaccard_components(frame([])).count() == 0
    text = prose(1, 50)
    found = jaccard_components(frame([(3, text), (3, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (3, 2), (3, 2)]


def test_texts_without_neighbours_leave_no_tokens_behind(spark, frame):
    def stored():
        return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    rng = np.random.default_rng(7)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 10**6, 2000))) for i in range(100)]
    before = stored()
    assert jaccard_components(frame(rows)).where("doc_id = component_id").count() == 100
    # Tokens would take 5 bytes for each of the 1996 shingles of a text.
    assert stored() - before < 100 * 1996


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_similar_sets_share_as_many_keys_as_told(percent):
    rng, keys, pairs = np.random.default_rng(percent), GroupKeys(percent), 0
    for _ in range(1500):
        a = np.unique(rng.integers(0, 1 << 40, int(2 ** rng.uniform(0, 10))).astype(np.uint64))
        changed = rng.integers(0, len(a) * (100 - percent) // 100 + 2)
        fresh = rng.integers(0, 1 << 40, rng.integers(0, changed + 1)).astype(np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[changed:], fresh]))
        same = len(np.intersect1d(a, b))
        if len(b) and 100 * same >= percent * (len(a) + len(b) - same):
            pairs += 1
            (of_a, needed_a), (of_b, needed_b) = keys(a), keys(b)
            assert len(np.intersect1d(of_a, of_b)) >= max(needed_a, needed_b) >= 1
    assert pairs > 500


def test_shared_keys_are_found_across_batches():
    rows = [(1, 5), (2, 5), (2, 5), (3, 1), (3, 1), (3, 2), (3, 2), (3, 9), (4, 1), (5, 1), (5, 2), (6, 1)]
    wanted = [(3, 1), (3, 2), (3, 9), (5, 1), (5, 2)]
    for size in range(1, len(rows) + 1):
        batches = [
            pa.record_batch([pa.array(c) for c in zip(*((k, s, 1) for k, s in rows[i : i + size]), strict=True)], ["key", "set_id", "needed"])
            for i in range(0, len(rows), size)
        ]
        found = [(r["key"], r["set_id"]) for b in jaccard_join._shared(batches) for r in b.to_pylist()]
        assert sorted(found) == wanted, size


def test_components_of_long_chains(spark):
    rng = np.random.default_rng(1)
    names = rng.permutation(200)
    chain = [(int(names[i]), int(names[i + 1])) for i in range(99)] + [(5, 5), (None, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {int(n): int(names[:100].min()) for n in names[:100]}


def neighbourhoods(spark, sets, needed):
    rows = [(key, i, needed[i]) for i, keys in enumerate(sets) for key in keys]
    links = jaccard_join._neighbours(spark.createDataFrame(rows, "key long, set_id long, needed int"))
    return components(len(sets), [(r.a, r.b) for r in links.collect()])


def test_sets_that_share_few_keys_are_no_neighbours(spark):
    # Two sets of a family share five keys, and one key is shared with the next family.
    sets = [{*range(10 * (i // 2), 10 * (i // 2) + 5), 1000 + i // 2, 1001 + i // 2} for i in range(12)]
    assert neighbourhoods(spark, sets, [3] * 12) == [i - i % 2 for i in range(12)]


@pytest.mark.parametrize("common", [1, 3, 16])
def test_sets_that_share_enough_keys_are_neighbours(spark, common, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMMON_SETS", common)
    rng = np.random.default_rng(common)
    # Low keys are in many sets, high ones in few.
    sets = [set((300 * rng.random(rng.integers(4, 25)) ** 2).astype(int).tolist()) for _ in range(60)]
    needed = rng.integers(2, 9, 60).tolist()
    found = neighbourhoods(spark, sets, needed)
    alike = [(i, j) for i in range(60) for j in range(i) if len(sets[i] & sets[j]) >= max(needed[i], needed[j])]
    assert len(alike) > 20 and all(found[i] == found[j] for i, j in alike)
