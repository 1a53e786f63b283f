"""Importance resampling against plain Python, and the radix sort against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tickerlake.llm.importance import draw_like_target
from tickerlake.llm.radix_sort import with_rank


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def drawn(rows, target, longest, percent):
    found = [(i, *features(t, longest)) for i, t in rows]
    held, wanted = Counter(b for _, f, _ in found for b in f), Counter(b for t in target for b in features(t, longest)[0])
    s, t = held.total() + 10_000, wanted.total() + 10_000
    result = []
    for i, f, n_words in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((held[b] + 1) * t))) for b in f)
        noise = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        result.append((i, len(f), weight, score, n_words))
    order = sorted((r for r in result if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r: n + 1 for n, r in enumerate(order[: len(order) * percent // 100])}
    return sorted((*r[:4], ranks.get(r) or 0) for r in result)


def test_draw_equals_plain_python(frame, prose):
    rows = [(i, prose(i, 5 + i * 13 % 60).title() + " é¼x_y") for i in range(300)] + [(-5, None), (500, ""), (501, "!? \n"), (502, "a " * 30_000)]
    target = [prose(1000 + i, 40) for i in range(20)] + [None, "zz Ünï 12"]
    for longest, percent in ((1, 10), (2, 50)):
        found = draw_like_target(frame(rows), frame(list(enumerate(target))), percent, longest=longest)
        assert sorted((*r[:4], r.rank or 0) for r in found.collect()) == drawn(rows, target, longest, percent)


def test_repeated_rows_and_empty_tables(frame, prose):
    twice = draw_like_target(frame([(1, prose(1, 30))] * 2), frame([]), 50).collect()
    assert sorted(r.rank or 0 for r in twice) == [0, 1]
    assert draw_like_target(frame([]), frame([(1, "a")])).count() == 0


def test_radix_sort_ranks_by_all_keys(spark):
    random.seed(3)
    rows = [(random.choice((-(2**40), -1, 0, 3, 2**33)), random.randrange(5000), i) for i in range(3000)]
    found = with_rank(spark.createDataFrame(rows, "a long, b long, id long").repartition(7), ["a", "b"]).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(1, 3001))
    assert [(r.a, r.b) for r in found] == sorted((a, b) for a, b, _ in rows)
