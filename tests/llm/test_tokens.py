"""Token counts, packing and the token store against plain encoding of each text."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from ferrule.llm.packing import best_fit_decreasing, pack_documents
from ferrule.llm.perfect_hash import build_perfect_hash
from ferrule.llm.token_counts import TokenCounter, count_tokens
from ferrule.llm.token_store import read_documents, write_store
from ferrule.llm.tokens import ChunkEncoder, load_tokenizer, tokenizer_path

PATH = tokenizer_path()


def encoded(text):
    return load_tokenizer(PATH).encode(text or "", add_special_tokens=False).ids


def test_chunks_give_the_ids_of_the_whole_text():
    draw, encoder, counter = random.Random(1), ChunkEncoder(PATH), TokenCounter(PATH)
    parts = ["a", " ", "  ", "\n", " \n", "\t", "'s", "don't", "é", "漢字", "\x1c", "\x85", "1", "23", "!!", "...",
             "<|endoftext|>", "the", " of", "​", "😀", "Ing", "\r\n", ",", "word."]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), dtype=np.uint32).tolist() == encoded(text), text
        assert counter.count(text) == len(encoded(text)), text


def test_token_counts(odd_docs, no_docs):
    want = Counter((r.doc_id, len((r.text or "").encode()), len(encoded(r.text)), len(encoded(r.text)) > 1024)
                   for r in odd_docs.collect())
    assert Counter(map(tuple, count_tokens(odd_docs, PATH).collect())) == want
    assert count_tokens(no_docs, PATH).count() == 0


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(0).integers(1, 65, 500)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    window, _ = best_fit_decreasing(lengths, 64)
    assert sorted(64 - np.bincount(window, weights=lengths)) == sorted(rooms)


def test_packing_keeps_every_id_once(odd_docs, no_docs):
    pieces = pack_documents(odd_docs, PATH, capacity=256, block_tokens=5000).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        got[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    want = defaultdict(list)
    for r in odd_docs.collect():
        ids = encoded(r.text) + [1]
        want[r.doc_id] += [(s, ids[s:s + 256]) for s in range(0, len(ids), 256)]
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert pack_documents(no_docs, PATH).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(0, 2**63, 10_000).astype(np.uint64)
    assert sorted(build_perfect_hash(keys).numbers(keys).tolist()) == list(range(10_000))


def test_store_round_trip(spark, odd_docs, no_docs, scratch):
    write_store(odd_docs, f"{scratch}/store", PATH)
    rows = read_documents(spark, f"{scratch}/store", odd_docs).orderBy("start").collect()
    got = Counter((r.doc_id, r.ids) for r in rows)
    assert got == Counter((r.doc_id, np.array(encoded(r.text) + [0], dtype="<u4").tobytes()) for r in odd_docs.collect())
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda k: (k is not None, k or 0))
    unknown = spark.createDataFrame([(10**9,), (-5,)], "doc_id long")
    assert read_documents(spark, f"{scratch}/store", unknown).count() == 0
    write_store(no_docs, f"{scratch}/none", PATH)
    assert read_documents(spark, f"{scratch}/none", odd_docs).count() == 0
