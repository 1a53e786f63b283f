import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tickerlake.llm.sentencepieces import Normalizer, SpanEncoder, encode_documents, model_bytes

PARTS = ["a", "the", " ", "  ", "\n", "▁", "é", "中", "\x00", "<s>", "½", "①", "ｱ", "ﾞ", "é", "　", "🙂", "ﬁ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 10))) for _ in range(2000)]


@pytest.fixture(scope="module")
def model():
    return model_bytes("piece_bpe_32k.model")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_map_matches_the_library(rule, squeeze, texts):
    library = SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=squeeze, add_dummy_prefix=squeeze)
    ours = Normalizer(library.serialized_model_proto())
    for text in texts:
        normal, source = ours(text.encode())
        assert normal.decode() == library.normalize(text), repr(text)
        assert len(source) == len(normal) + 1 and (np.diff(source) >= 0).all()


def test_ids_and_spans_match_the_library(model, texts):
    library = SentencePieceProcessor(model_proto=model)
    for text, (ids, starts) in zip(texts, SpanEncoder(model).encode(texts), strict=True):
        assert ids.tolist() == [1, *library.encode(text), 2]
        assert len(starts) == len(ids) + 1 and starts[-1] == len(text.encode())
        pieces = library.encode(text, return_type="proto").pieces
        if not any(library.is_byte(p.id) for p in pieces):
            assert starts[1:-2].tolist() == [p.begin for p in pieces]


def test_documents_decode_to_their_text(frame, model, prose):
    rows = [(1, None), (2, ""), (3, prose(1, 30)), (3, prose(1, 30)), (4, "é 中\n" * 4000)]
    found = encode_documents(frame(rows), model).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [text or "" for _, text in rows]
    assert np.frombuffer(found[0].ids, "<u4").tolist() == [1, 2]
    assert encode_documents(frame([]), model).count() == 0
