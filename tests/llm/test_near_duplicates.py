"""Near-duplicate groups against comparing all fingerprints, and the pipeline over odd rows."""

from __future__ import annotations

import numpy as np

from ferrule.llm.components import connected_components
from ferrule.llm.simhash import fingerprint, fingerprint_links, near_duplicates, one_of_each_group


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    """The first member of each fingerprint's group."""
    values, group = np.array(prints, dtype=np.int64).view(np.uint64), list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= max_bits):
            a, b = sorted((top(i), top(int(j))))
            group[b] = a
    return [top(i) for i in range(len(prints))]


def test_links_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 30)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(25):  # within a few bits, so that groups chain
            values.add(int(c) ^ int(np.bitwise_or.reduce(1 << draw.integers(0, 62, draw.integers(1, 5)))))
    prints = sorted(values)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for max_bits, block in ((3, 2048), (3, 8), (1, 2048)):
        roots = {r.node: r.root for r in connected_components(
            fingerprint_links(frame, max_bits=max_bits, block=block)).collect()}
        want = plain_groups(prints, max_bits)
        assert [roots.get(p, p) for p in prints] == [prints[g] for g in want]


def test_near_duplicates(odd_docs, no_docs):
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text or ""))
    prints = [fingerprint(r.text) for r in rows]
    first = plain_groups(prints, 3)
    want = sorted((str(r.doc_id), f"{p % 2**64:016x}", str(rows[g].doc_id)) for r, p, g in zip(rows, prints, first))
    got = near_duplicates(odd_docs)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got.collect()) == want
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # Of each group the rows with its smallest id stay, and all other texts under such an id.
    ids = {rows[g].doc_id for g in first if rows[g].doc_id is not None}
    idless = {rows[g].text for g in first if rows[g].doc_id is None}
    want = {(r.doc_id, r.text) for r in rows if r.doc_id in ids} | {(None, t) for t in idless}
    assert idless and sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in kept.collect())
    assert near_duplicates(no_docs).count() == one_of_each_group(no_docs).count() == 0
