"""Plain-Python headline scorer, written from the scoring rules, for tests."""

from __future__ import annotations

import math
import re
import unicodedata

LETTERS = re.compile(r"[^\W\d_]+")


def score_title(title: str | None, lexicon: dict[str, tuple[str, float]]) -> float | None:
    """Score one title with ``lexicon``: token -> (kind, weight)."""
    if title is None:
        return None
    text = unicodedata.normalize("NFC", title)
    tokens = LETTERS.findall(text)
    infos = [lexicon.get(t.lower()) for t in tokens]
    kinds = [i[0] if i else None for i in infos]
    has_lower = any(ch.islower() for ch in text)
    contrast = kinds.index("contrast") if "contrast" in kinds else None
    total, any_valence = 0.0, False
    for i, (tok, info) in enumerate(zip(tokens, infos)):
        if not info or info[0] != "valence":
            continue
        any_valence = True
        v = info[1]
        sign = (v > 0) - (v < 0)
        if has_lower and len(tok) >= 2 and all(ch.isupper() for ch in tok):
            v += sign * 0.733
        if i > 0 and kinds[i - 1] == "booster":
            v += sign * infos[i - 1][1]
        if any(kinds[j] == "negator" for j in range(max(0, i - 3), i)):
            v *= -0.74
        if contrast is not None:
            v *= 0.5 if i < contrast else 1.5
        total += v
    if not any_valence:
        return 0.0
    if total != 0:
        total += ((total > 0) - (total < 0)) * 0.292 * min(text.count("!"), 4)
    return total / math.sqrt(total * total + 15)
