"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random
from collections import Counter

from ferrule.llm.queries import periodic_runs
from ferrule.llm.repetition import collapse_batch, collapse_repetition, strongest_run


def plain_runs(words: list[bytes]) -> tuple[list[tuple[int, int, int]], str]:
    """Stretches of equal words a period apart, for each period from the smallest, and the words without repeats."""
    found, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = (at, end + period - at)
            if stretch[1] >= max(24, 3 * period) and stretch not in seen:
                seen.add(stretch)
                found.append((*stretch, period))
            at = max(end, at + 1)
    found.sort(key=lambda run: (run[0], run[2]))
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, " ".join(w.decode() for i, w in enumerate(words) if i not in gone)


def repetitive_text(draw: random.Random) -> str:
    letters, words = [f"w{i}" for i in range(draw.choice([1, 2, 2, 3, 5, 50]))], []
    for _ in range(draw.randint(0, 7)):
        block = [draw.choice(letters) for _ in range(draw.randint(1, draw.choice([2, 5, 30])))]
        words += (block * draw.randint(1, 14))[:draw.randint(1, 300)]
        words = (words * draw.choice([1, 1, 1, 3]))[:500]
        words += [f"z{draw.random()}"] * draw.randint(0, 1)
    return " ".join(words)


def test_runs_match_a_plain_search():
    draw, n_runs = random.Random(3), 0
    for _ in range(60):
        texts = [repetitive_text(draw).encode() for _ in range(draw.randint(1, 10))]
        want = [plain_runs(t.split()) for t in texts]
        assert collapse_batch(texts) == want
        n_runs += sum(len(found) for found, _ in want)
    assert n_runs > 500


def test_odd_rows(spark, odd_docs, no_docs):
    texts = ["a " * 30_000, "one two " * 12, "one two " * 11 + "one", "a b\x85c\xa0d " * 9]
    docs = odd_docs.unionByName(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
                                allowMissingColumns=True)
    rows = docs.withColumn("found", collapse_repetition("text")).collect()
    got = Counter((r.text, tuple(map(tuple, r.found.runs)), r.found.collapsed) for r in rows if len(r.text or "") < 9999)
    want = Counter()
    for r in rows:
        if len(r.text or "") < 9999:
            runs, collapsed = plain_runs((r.text or "").encode().split())
            want[r.text, tuple(runs), collapsed] += 1
    assert got == want
    assert [tuple(r.found.runs[0]) for r in rows if r.text == texts[0]] == [(0, 30_000, 1)]
    assert periodic_runs(no_docs).count() == 0
    assert periodic_runs(docs).count() == len(rows)


def test_strongest_run_prefers_more_periods_then_the_first(spark):
    cases = [([], None), ([(0, 30, 10), (40, 24, 2), (70, 48, 4)], (40, 24, 2)), ([(5, 300, 100), (9, 299, 99)], (9, 299, 99)),
             ([(5, 60, 20), (5, 30, 10)], (5, 60, 20))]
    rows = spark.createDataFrame([(i, runs) for i, (runs, _) in enumerate(cases)],
                                 "id int, runs array<struct<start:long,length:long,period:long>>")
    got = {r.id: r.top and tuple(r.top) for r in rows.select("id", strongest_run("runs").alias("top")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
