"""SentencePiece ids and texts against the library's own."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ferrule.llm.piece_tokens import PieceCoder, code_documents, decode_pieces
from ferrule.llm.tokens import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")
PARTS = ["a", " ", "  ", "\n", "\t", "'s", "don't", "é", "漢字", "\x00", "\x85", "23", "...", "<s>", "<0x0A>", "the",
         " of", "​", "\U0001f600", "Ing", "\r\n", "word.", "▁", "        ", "aaaa", "tion", "龘", " "]


def as_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, dtype="<u4").tolist()


def test_ids_and_texts_are_those_of_the_library():
    draw, coder = random.Random(4), PieceCoder(MODEL, kept_words=500)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(chr(draw.choice([draw.randrange(97, 123), draw.randrange(32, 0x3000)])) for _ in range(draw.randint(1, 60)))
              for _ in range(5000)]
    texts += ["x" * 20_000, " " * 20_001, " " * 40 + "abc", "ab" * 5000, "漢" * 3000]
    for at in range(0, len(texts), 1000):
        some = texts[at:at + 1000]
        got, want = coder.encode_batch(some), coder.library.encode(some)
        assert list(map(as_ids, got)) == want
        assert list(map(coder.decode, got)) == [coder.library.decode(ids) for ids in want]


def test_any_ids_decode_as_in_the_library():
    draw, coder = random.Random(5), PieceCoder(MODEL)
    for _ in range(5000):  # bytes in any order, mostly no UTF-8
        ids = [draw.randrange(32_000 if draw.random() < 0.5 else 260) for _ in range(draw.randint(0, 8))]
        assert coder.decode(np.array(ids, dtype="<u4").tobytes()) == coder.library.decode(ids), ids


def test_documents(odd_docs, no_docs):
    library = PieceCoder(MODEL).library
    coded = code_documents(odd_docs, MODEL).withColumn("again", decode_pieces("ids", MODEL))
    got = Counter((r.doc_id, tuple(as_ids(r.ids)), r.decoded, r.again) for r in coded.collect())
    want = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        want[r.doc_id, tuple(ids), library.decode(ids), library.decode(ids)] += 1
    assert got == want
    assert code_documents(no_docs, MODEL).count() == 0
    assert odd_docs.limit(1).selectExpr("cast(null as binary) b").select(decode_pieces("b", MODEL)).first()[0] == ""
