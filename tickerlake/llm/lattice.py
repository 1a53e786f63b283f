"""Probability of words over all their segmentations into known pieces."""

from __future__ import annotations

import math

import numpy as np

from tickerlake.llm.sentencepieces import message_fields

MARK = "▁"
#: Words longer than this are summed one by one.
LONG_WORD = 32
_UNIGRAM, _NORMAL, _BYTE = 1, 1, 6
#: Factor of the 64-bit hashes by which pieces are found, and the bits of them that a first look takes.
_FACTOR, _FIRST_BITS = 0x9E3779B97F4A7C15, 21


def piece_scores(model: bytes) -> dict[str, float]:
    """Log probabilities of a SentencePiece model's pieces, as its scores give them.

    Scores of a unigram model are log probabilities.  Those of a byte-pair model
    are negative ranks, from which frequencies are taken to fall as Zipf's law says.
    """
    pieces, kind = {}, _UNIGRAM
    for field, value in message_fields(model):
        if field == 2:
            kind = dict(message_fields(value)).get(3, _UNIGRAM)
        elif field == 1:
            piece = dict(message_fields(value))
            if piece.get(3, _NORMAL) in (_NORMAL, _BYTE):
                pieces[piece[1].decode()] = len(pieces)
    if kind == _UNIGRAM:
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        weights = {p: math.exp(known.get_score(known.piece_to_id(p))) for p in pieces}
    else:
        weights = {p: 1 / (10 + rank) for p, rank in pieces.items()}
    total = sum(weights.values())
    return {p: math.log(w / total) if w else -50.0 for p, w in weights.items()}


def _sum(logs: list[float]) -> float:
    most = max(logs)
    return most if len(logs) == 1 else most + math.log(sum([math.exp(x - most) for x in logs]))


class Lattice:
    """Sums over every way to write a word with weighted pieces, in log space.

    Characters that no piece covers are written with byte pieces.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self._bytes = [f"<0x{b:02X}>" for b in range(256)]

    def spelled(self, character: str) -> float:
        """Score of a character that is written with byte pieces."""
        return sum(self.scores.get(self._bytes[b], -20.0) for b in character.encode("utf-8", "replace"))

    def add_spelled(self, character: str, part: float, uses: dict[str, float]) -> None:
        for b in character.encode("utf-8", "replace"):
            uses[self._bytes[b]] = uses.get(self._bytes[b], 0.0) + part

    def _edges(self, text: str) -> list[list[tuple[int, float]]]:
        """For each end the starts and scores of the pieces that end there."""
        score, longest, edges = self.scores.get, self.longest, []
        for end in range(1, len(text) + 1):
            found = [
                (start, s) for start in range(max(0, end - longest), end) if (s := score(text[start:end])) is not None
            ]
            if not found or found[-1][0] != end - 1:
                found.append((end - 1, self.spelled(text[end - 1])))
            edges.append(found)
        return edges

    def log_probability(self, word: str) -> float:
        """Natural log of the probability of ``word`` with its leading space mark."""
        reached = [0.0]
        for found in self._edges(MARK + word):
            reached.append(_sum([reached[start] + s for start, s in found]))
        return reached[-1]

    def add_uses(self, word: str, count: int, uses: dict[str, float]) -> None:
        """Add to ``uses`` how often each piece is expected in ``count`` such words."""
        text = MARK + word
        edges, reached = self._edges(text), [0.0]
        for found in edges:
            reached.append(_sum([reached[start] + s for start, s in found]))
        # Share of the word's probability that passes each position.
        share = [0.0] * len(text) + [float(count)]
        for end in range(len(text), 0, -1):
            if share[end] < 1e-9 * count:
                continue
            for start, s in edges[end - 1]:
                part = share[end] * math.exp(reached[start] + s - reached[end])
                share[start] += part
                piece = text[start:end]
                if piece in self.scores:
                    uses[piece] = uses.get(piece, 0.0) + part
                else:
                    self.add_spelled(piece, part, uses)


class WordLattices:
    """The same sums as :class:`Lattice`, for many words of one length at a time."""

    def __init__(self, scores: dict[str, float]):
        self.single = Lattice(scores)
        self.pieces = list(scores)
        hashes = np.array([self._hash(p) for p in self.pieces], np.uint64)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self._first_look = np.zeros(1 << _FIRST_BITS, bool)
        self._first_look[hashes >> np.uint64(64 - _FIRST_BITS)] = True
        self._scores = np.append(list(scores.values()), -np.inf)

    def _spans(self, length: int) -> list[tuple[int, int]]:
        return [(i, j) for j in range(1, length + 1) for i in range(max(0, j - self.single.longest), j)]

    @staticmethod
    def _hash(piece: str) -> int:
        found = 0
        for character in piece:
            found = (found + ord(character) + 1) * _FACTOR % (1 << 64)
        return found

    def _found(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, -1 where there is none."""
        numbers = np.full(hashes.shape, -1)
        likely = self._first_look[hashes >> np.uint64(64 - _FIRST_BITS)]
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
        numbers[likely] = np.where(self._hashes[at] == wanted, self._order[at], -1)
        return numbers

    def _numbered(self, texts: list[str]) -> np.ndarray:
        """Number of the piece at each span of each text, -1 where there is none."""
        length = len(texts[0])
        characters = np.array(texts, f"<U{length}").view("<u4").reshape(len(texts), length).T.astype(np.uint64) + np.uint64(1)
        # Of the span from each start to the current end.
        hashes, numbers = np.zeros_like(characters), []
        for end in range(1, length + 1):
            spans = hashes[max(0, end - self.single.longest) : end]
            spans += characters[end - 1]
            spans *= np.uint64(_FACTOR)
            numbers.append(self._found(spans))
        return np.concatenate(numbers)

    def _forward(self, texts: list[str], spans: list[tuple[int, int]], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = self._scores[numbers]
        for at, (i, j) in enumerate(spans):
            if j - i == 1:
                for row in np.flatnonzero(numbers[at] < 0):
                    scores[at, row] = self.single.spelled(texts[row][i])
        reached, at = np.zeros((len(texts[0]) + 1, len(texts))), 0
        for j in range(1, len(texts[0]) + 1):
            n = min(j, self.single.longest)
            reached[j] = np.logaddexp.reduce(reached[j - n : j] + scores[at : at + n], axis=0)
            at += n
        return reached, scores

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of the probability of each word with its leading space mark."""
        out = np.zeros(len(words))
        for rows in self._by_length(words):
            if len(words[rows[0]]) > LONG_WORD:
                out[rows] = [self.single.log_probability(words[r]) for r in rows]
            else:
                texts = [MARK + words[r] for r in rows]
                spans = self._spans(len(texts[0]))
                out[rows] = self._forward(texts, spans, self._numbered(texts))[0][-1]
        return out

    def expected_uses(self, words: list[str], counts: np.ndarray) -> dict[str, float]:
        """How often each piece is expected in words that come ``counts`` times."""
        total, rare = np.zeros(len(self.pieces) + 1), {}
        for rows in self._by_length(words):
            if len(words[rows[0]]) > LONG_WORD:
                for r in rows:
                    self.single.add_uses(words[r], int(counts[r]), rare)
                continue
            texts = [MARK + words[r] for r in rows]
            spans = self._spans(len(texts[0]))
            numbers = self._numbered(texts)
            reached, scores = self._forward(texts, spans, numbers)
            share = np.zeros_like(reached)
            share[-1] = counts[rows]
            parts = np.zeros_like(scores)
            for at in range(len(spans) - 1, -1, -1):
                i, j = spans[at]
                parts[at] = part = share[j] * np.exp(reached[i] + scores[at] - reached[j])
                share[i] += part
                if j - i == 1:
                    for row in np.flatnonzero(numbers[at] < 0):
                        self.single.add_spelled(texts[row][i], part[row], rare)
            total += np.bincount(numbers.ravel() % len(total), parts.ravel(), len(total))
        for number in np.flatnonzero(total[:-1]):
            rare[self.pieces[number]] = rare.get(self.pieces[number], 0.0) + total[number]
        return rare

    def _by_length(self, words: list[str]) -> list[np.ndarray]:
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if words else []


def reweighted(scores: dict[str, float], uses: dict[str, float], smoothing: float = 0.1) -> dict[str, float]:
    """Scores from expected uses; pieces never used keep a small share."""
    total = sum(uses.values()) + smoothing * len(scores)
    return {p: math.log((uses.get(p, 0.0) + smoothing) / total) for p in scores}

