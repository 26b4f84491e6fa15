"""Similar-word lookup against brute force, and word-vector training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.operators.embeddings import fit_word_vectors, similar_words
from ferrule.operators.sharded_embeddings import fit_sharded_vectors


def _brute_force(words, vectors, query, k):
    q = vectors[words.index(query)]
    sims = []
    for w, v in zip(words, vectors):
        if w != query:
            sims.append((-(v @ q) / (np.linalg.norm(v) * np.linalg.norm(q)), w))
    return [(w, -s) for s, w in sorted(sims)[:k]]


def test_similar_words_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i:03d}" for i in range(300)]
    vectors = rng.normal(size=(300, 8))
    vectors[7] = vectors[3] * 2.0  # exact tie in cosine with w003's own neighbours
    vectors[8] = vectors[3] * 3.0
    df = spark.createDataFrame([(w, v.tolist()) for w, v in zip(words, vectors)],
                               "word string, vector array<double>").repartition(6)
    queries = spark.createDataFrame([("w003",), ("w003",), ("w100",), ("missing",)], "query string")
    got = similar_words(df, queries, k=10).orderBy("query", "rank").collect()
    assert {r["query"] for r in got} == {"w003", "w100"}
    for q in ("w003", "w100"):
        rows = [(r["word"], r["similarity"]) for r in got if r["query"] == q]
        expected = _brute_force(words, vectors, q, 10)
        assert [w for w, _ in rows] == [w for w, _ in expected]
        assert [s for _, s in rows] == pytest.approx([s for _, s in expected], abs=1e-12)


def test_similar_words_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(1)
    words = [f"v{i}" for i in range(50)]
    df = spark.createDataFrame([(w, rng.normal(size=4).tolist()) for w in words], "word string, vector array<double>")
    queries = spark.createDataFrame([(w,) for w in words], "query string")
    whole = similar_words(df, queries, k=3).collect()
    for sizes in ((7, 1000), (1000, 9), (11, 6)):
        blocks = similar_words(df, queries, k=3, query_block=sizes[0], word_block=sizes[1]).collect()
        assert sorted(map(tuple, whole)) == sorted(map(tuple, blocks))
    assert len(whole) == 150


def test_word_vectors_counts_are_exact(spark):
    sentences = [["stocks", "fall", "as", "markets", "slide"], ["stocks", "rise", ""], ["markets", "rise", ""]] * 6
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    vectors = fit_word_vectors(df, vector_size=10, num_partitions=2)
    counts = {r["word"]: r["count"] for r in vectors.collect()}
    assert counts == {"stocks": 12, "fall": 6, "as": 6, "markets": 12, "slide": 6, "rise": 12, "": 12}
    lengths = vectors.select(F.size("vector").alias("n")).distinct().collect()
    assert [r["n"] for r in lengths] == [10]


@pytest.mark.parametrize("fit", [
    lambda df: fit_word_vectors(df, vector_size=16, max_iter=5, num_partitions=1),
    lambda df: fit_sharded_vectors(df, vector_size=16, passes=5, shards=3),
])
def test_word_vectors_group_words_sharing_contexts(spark, fit):
    # Made-up corpus: two vocabularies that never share a sentence.
    import random
    rng = random.Random(11)
    groups = [[f"a{i}" for i in range(6)], [f"b{i}" for i in range(6)]]
    sentences = [[rng.choice(groups[k]) for _ in range(8)] for k in (0, 1) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    vec = {r["word"]: np.array(r["vector"]) for r in fit(df).collect()}

    def cos(a, b):
        return float(vec[a] @ vec[b] / (np.linalg.norm(vec[a]) * np.linalg.norm(vec[b])))

    within = np.mean([cos(a, b) for g in groups for a in g for b in g if a != b])
    across = np.mean([cos(a, b) for a in groups[0] for b in groups[1]])
    assert within > across + 0.2


def test_sharded_vectors_keep_every_frequent_word(spark):
    sentences = [["stocks", "fall", ""], ["rare"], None, [], ["stocks"] * 2500] + [["fall", ""]] * 5
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    for shards in (1, 7):
        rows = fit_sharded_vectors(df, vector_size=4, shards=shards).collect()
        assert {r["word"]: r["count"] for r in rows} == {"stocks": 2501, "fall": 6, "": 6}
        assert all(len(r["vector"]) == 4 and np.isfinite(r["vector"]).all() for r in rows)
    assert fit_sharded_vectors(df.where("tokens is null"), vector_size=4, shards=2).count() == 0
