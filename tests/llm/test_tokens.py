import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tickerlake.llm import packing, token_files, tokens, word_table
from tickerlake.llm.elias_fano import EliasFano
from tickerlake.llm.tokens import TextEncoder, tokenizer_text


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_text("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


ODD_PARTS = ["a", "word", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "é", "12", "'s", ".", "<|endoftext|>", "中", "\x00"]


def test_pieces_encode_like_the_whole_text(tokenizer, ids_of):
    rng = random.Random(5)
    texts = ["".join(rng.choices(ODD_PARTS, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, TextEncoder(tokenizer).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(text), repr(text)


def test_part_of_a_column_is_encoded_like_whole_texts(tokenizer, ids_of):
    # Made up: letters and signs next to each other whose bytes are alike.
    parts = ["re", "É", "ß", "×", "÷", "ķ", "ж", "か", "\u3000", "\u2003", "“", "’s", "…", "\u0301", "ª", "\r\n", "\n", "'", "t ", " ", " x"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    column = pa.array(["before", *texts, "after "]).slice(1, len(texts))
    for text, ids in zip(texts, TextEncoder(tokenizer).encode(column), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(text), repr(text)


def test_a_word_after_a_sign_is_encoded_once(tokenizer, monkeypatch):
    encoder, asked = TextEncoder(tokenizer), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    for end in ",;:.!?)":
        encoder.encode([f"so (often{end} he said"])
    assert sum("(often" in text for text in asked) == 1


@pytest.mark.parametrize("n", [1, 2, 600, 5000])
def test_elias_fano_returns_any_range(n):
    values = np.sort(np.random.default_rng(n).integers(0, n * 37, n))
    coded = EliasFano.from_parts(*EliasFano.of(values).parts())
    assert coded.select(0, n).tolist() == values.tolist()
    assert coded.select(n // 3, n // 3 + 1).tolist() == [coded[n // 3]] == [values[n // 3]]
    assert sum(coded.parts()[0][k] for k in ("low", "high")) * 8 <= n * (2 + np.log2(37) + 1) + 512


def check_plan(histogram, plan):
    placed = np.zeros_like(histogram)
    for lengths, alike in plan:
        assert sum(lengths) < len(histogram)
        for n in lengths:
            placed[n] += alike
    assert (placed == histogram).all()


@pytest.mark.parametrize("docs", [0, 1, 50, 5000, 500_000])
def test_plan_holds_all_and_wastes_little(docs):
    lengths = np.random.default_rng(docs).gamma(2, 300, docs).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_sequences(histogram)
    check_plan(histogram, plan)
    needed = -(-int(lengths.sum()) // 2048)
    assert needed <= sum(alike for _, alike in plan) <= needed + 1


def test_plan_of_lengths_that_never_fill_a_sequence():
    histogram = np.zeros(2049, int)
    histogram[1500] = 40
    histogram[2048] = 3
    plan = packing.plan_sequences(histogram)
    check_plan(histogram, plan)
    assert sum(alike for _, alike in plan) == 43


@pytest.mark.parametrize("lengths", [[100], range(1, 301), [90, 170, 260], [1024, 100, 30]])
def test_short_texts_fill_sequences(lengths):
    histogram = np.zeros(2049, int)
    histogram[list(lengths)] = 1000
    plan = packing.plan_sequences(histogram)
    check_plan(histogram, plan)
    # No sequence but the last has room for another of the shortest texts, or for much more.
    needed = int(histogram @ np.arange(2049)) / (2048 - min(lengths))
    assert sum(alike for _, alike in plan) <= needed + 1


ODD_DOCS = [(1, None), (2, ""), (3, " "), (5, "a b c"), (5, "a b c"), (-4, "same text"), (9, "word " * 5000), (8, "x" * 9000)]


def test_packed_pieces_fill_sequences_without_gaps(frame, prose, tokenizer, ids_of):
    rows = ODD_DOCS + [(100 + i, prose(i, 1 + i * 7 % 300)) for i in range(80)]
    packed = packing.pack_documents(frame(rows), tokenizer, size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packed:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id, text in rows:
        if doc_id != 5:
            ids, start = np.array([*ids_of(text), 0], "<u4"), 0
            for number, row in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
                assert (row.piece, row.start) == (number, start)
                assert row.ids_crc32 == zlib.crc32(ids[start : start + row.length])
                assert row.length == 256 or number == 0
                start += row.length
            assert start == len(ids)
    assert len(by_doc[5]) == 2
    assert packing.pack_documents(frame([]), tokenizer).count() == 0


def test_token_files_return_what_was_written(frame, prose, tokenizer, ids_of, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "READ_IDS", 500)
    rows = ODD_DOCS + [(100 + i, prose(i, i)) for i in range(60)]
    files = token_files.write_token_files(frame(rows), str(tmp_path / "ids"), tokenizer, end_id=2)
    found = sorted(map(tuple, token_files.read_documents(files).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert found == expected
    first = token_files.TokenFile(files.orderBy("start").first()["path"])
    assert first.ids(*first.bounds(0, 1)).tolist() == [*ids_of("same text"), 2]
    none = token_files.write_token_files(frame([]), str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read_documents(none).count() == 0


def test_files_close_by_their_number_of_documents(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCS", 7)
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)))
    ids = [np.arange(i, dtype="<u2").tobytes() for i in range(1, 18)]
    batch = pa.record_batch([pa.array(range(17)), pa.array([2] * 17), pa.array(ids)], ["doc_id", "width", "ids"])
    files = [row for b in token_files._write([batch], str(tmp_path)) for row in b.to_pylist()]
    assert [(f["number"], f["first_doc"], f["n_docs"], f["n_ids"]) for f in files] == [(0, 0, 7, 28), (1, 7, 7, 77), (2, 14, 3, 48)]


def test_worker_tables_stay_within_their_bytes(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "HELD_BYTES", 200_000)
    encoder, letters = tokens.TextEncoder(tokenizer), random.Random(1)
    for _ in range(60):
        # Made up: long texts without a space, each of them new.
        text = "".join(letters.choices("abcdefgh/", k=5000))
        assert len(encoder.encode([text])[0]) == 4 * len(ids_of(text))
        held = sum(len(k) + len(v) for table in (encoder._words, encoder._pieces) for k, v in table.items())
        assert held < 200_000 + 10 * len(text)
    table = word_table.WordTable(2, lambda words: np.ones((len(words), 2)), limit=100_000)
    for i in range(50):
        assert table([f"{i}-{j}" + "x" * 1000 for j in range(20)]).shape == (20, 2)
        assert sum(map(len, table._rows)) < 130_000


def test_words_in_use_are_encoded_once(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "HELD_BYTES", 4000)
    encoder, letters, asked = tokens.TextEncoder(tokenizer), random.Random(2), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    for _ in range(100):
        # Made up: a known word before one that is new each time, so that tables fill up.
        encoder.encode(["so often " + "".join(letters.choices("abcdefgh", k=12))])
    assert sum(" often" in text for text in asked) == 1
