"""Word vectors for vocabularies of any size, trained shard by shard.

`embeddings.fit_word_vectors` keeps all vectors on Spark's driver.  Here words
are dealt out in shards, and pairs of neighbouring words in cells by the shards
of both.  A round trains cells that share no shard, each in a task of its own
that holds two shards; after as many rounds as there are shards every cell had
its turn (as in Lerer et al., PyTorch-BigGraph, 2019).  Each round's vectors are
written below the session's shared folder, so a lost executor costs one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.operators.common import numbered
from ferrule.operators.embeddings import MIN_COUNT, VECTOR_SIZE, WINDOW_SIZE, word_counts
from ferrule.workspace import new_run_dir, stored

LONGEST_SENTENCE = 1000  # tokens; longer ones are cut, as in Spark ML
CELL_PAIRS = 2_000_000
MINIBATCH = 512
NEGATIVES = 5
STATE = "centre boolean, shard int, vectors binary"


def _coded_sentences(sentences: DataFrame, vocabulary: DataFrame, tokens_col: str) -> DataFrame:
    """``shard`` and ``row`` arrays of each sentence's vocabulary words, in order."""
    kept = stored(sentences.select(F.monotonically_increasing_id().alias("id"), F.col(tokens_col).alias("tokens")), "sentences")
    words = kept.select("id", F.posexplode("tokens").alias("at", "word")).join(vocabulary, "word")
    ordered = F.array_sort(F.collect_list(F.struct("at", "shard", "row")))
    return (words.groupBy("id", F.floor(F.col("at") / LONGEST_SENTENCE)).agg(ordered.alias("words"))
            .select(F.col("words.shard").alias("shard"), F.col("words.row").alias("row")))


def _neighbours(sentence: np.ndarray, window: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centre and context positions of all tokens; ``sentence`` numbers the sentence of each token."""
    reach = draw.integers(1, window, len(sentence), endpoint=True)
    pairs = []
    for step in range(1, window + 1):
        near = np.flatnonzero(sentence[step:] == sentence[:-step])
        pairs += [(a[reach[a] >= step], b[reach[a] >= step]) for a, b in ((near, near + step), (near + step, near))]
    return tuple(map(np.concatenate, zip(*pairs)))


def _pairs_by_cell(coded: DataFrame, shards: int, parts: int, window: int, seed: int) -> DataFrame:
    """Word pairs as arrays of rows ``a`` and ``b``, with the round and the cell in which they are trained."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            shard, row = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            sentence = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(0).offsets.to_numpy()))
            a, b = _neighbours(sentence, window, draw)
            part = draw.integers(0, parts, len(a))
            cell = (part * shards + (shard[b] - shard[a]) % shards) * shards + shard[a]
            order = np.argsort(cell, kind="stable")
            found, start = np.unique(cell[order], return_index=True)
            offsets = pa.array(np.append(start, len(order)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found // shards, pa.int32()), pa.array(found % shards, pa.int32()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(row[x[order]], pa.int32())) for x in (a, b))],
                names=["round", "shard", "a", "b"])

    return coded.mapInArrow(deal, "round int, shard int, a array<int>, b array<int>")


def _step(table: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """Move rows against their mean gradients; the last column sums their squares, which shortens later moves."""
    used, at = np.unique(rows, return_inverse=True)
    mean = np.zeros((len(used), gradient.shape[1]), dtype=np.float32)
    np.add.at(mean, at, gradient)
    mean /= np.bincount(at)[:, None]
    table[used, -1] += (mean ** 2).mean(axis=1)
    table[used, :-1] -= rate * mean / np.sqrt(table[used, -1:] + 1e-10)


def train_cell(centres: np.ndarray, contexts: np.ndarray, a: np.ndarray, b: np.ndarray, rate: float,
               draw: np.random.Generator) -> None:
    """Skip-gram with negative sampling over the pairs of one cell, changing both tables.

    Negatives are contexts of other pairs of the cell, so frequent words come up often.
    """
    order = draw.permutation(len(a))
    for at in range(0, len(order), MINIBATCH):
        own = order[at:at + MINIBATCH]
        others = np.column_stack([b[own], b[draw.integers(0, len(b), (len(own), NEGATIVES))]])
        x, y = centres[a[own], :-1], contexts[others, :-1]
        wrong = 1 / (1 + np.exp(-np.einsum("nd,nkd->nk", x, y)))
        wrong[:, 0] -= 1
        to_contexts = wrong[:, :, None] * x[:, None]
        _step(centres, a[own], np.einsum("nk,nkd->nd", wrong, y), rate)
        _step(contexts, others.ravel(), to_contexts.reshape(-1, x.shape[1]), rate)


def fit_sharded_vectors(sentences: DataFrame, *, shards: int, tokens_col: str = "tokens", vector_size: int = VECTOR_SIZE,
                        window_size: int = WINDOW_SIZE, min_count: int = MIN_COUNT, passes: int = 1, rate: float = 0.1,
                        seed: int = 123) -> DataFrame:
    """``(word, count, vector array<double>)`` for words seen ``min_count`` times.

    A task holds the vectors of two of the ``shards``, so choose their number by
    the size of the vocabulary; up to ``shards`` tasks train at a time.  Null
    sentences count as empty.
    """
    spark = sentences.sparkSession
    words = word_counts(sentences, tokens_col).where(F.col("count") >= min_count)
    places = numbered(words.withColumn("shard", F.pmod(F.xxhash64("word"), F.lit(shards)).cast("int")), "shard", "word", name="row")
    sizes = {r["shard"]: (r["first"], r["n"]) for r in places.groupBy("shard").agg(F.min("row").alias("first"), F.count("*").alias("n")).collect()}
    first = F.element_at(F.create_map(*[F.lit(x) for s, (at, _) in sizes.items() for x in (s, at)]), F.col("shard")) if sizes else F.lit(0)
    vocabulary = stored(places.withColumn("row", (F.col("row") - first).cast("int")), "vocabulary")

    total = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    parts = total * (window_size + 1) // (shards ** 2 * CELL_PAIRS) + 1
    pairs = f"{new_run_dir(spark, 'word-pairs')}/pairs"
    coded = _coded_sentences(sentences, vocabulary.select("word", "shard", "row"), tokens_col)
    _pairs_by_cell(coded, shards, parts, window_size, seed).write.partitionBy("round").parquet(pairs)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                tables = np.zeros((2, sizes.get(shard, (0, 0))[1], vector_size + 1), dtype=np.float32)
                tables[0, :, :-1] = (np.random.default_rng([seed, shard]).random(tables[0, :, :-1].shape) - 0.5) / vector_size
                yield pa.RecordBatch.from_arrays([pa.array([True, False]), pa.array([shard] * 2, pa.int32()),
                                                  pa.array([t.tobytes() for t in tables])], names=["centre", "shard", "vectors"])

    def train(key: tuple, cell: pa.Table, state: pa.Table) -> pa.Table:
        tables = {r["centre"]: np.frombuffer(r["vectors"], dtype=np.float32).reshape(-1, vector_size + 1).copy()
                  for r in state.to_pylist()}
        a, b = (cell[c].combine_chunks().flatten().to_numpy() for c in ("a", "b"))
        if len(a):
            train_cell(tables[True], tables[False], a, b, rate, np.random.default_rng([seed, key[0].as_py()]))
        return pa.table([state["centre"], state["shard"], pa.array([tables[c].tobytes() for c in state["centre"].to_pylist()])],
                        names=["centre", "shard", "vectors"])

    state = stored(spark.range(shards).select(F.col("id").cast("int")).mapInArrow(begin, STATE), "word-shards")
    table = spark.read.schema("shard int, a array<int>, b array<int>, round int").parquet(pairs)
    for step in range(passes * parts * shards):
        turn = step % (parts * shards)
        cell = F.when(F.col("centre"), F.col("shard")).otherwise(F.pmod(F.col("shard") - F.lit(turn), F.lit(shards)))
        state = stored(table.where(F.col("round") == turn).groupBy("shard").cogroup(
            state.groupBy(cell.cast("int"))).applyInArrow(train, STATE), "word-shards")

    def read_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                vectors = np.frombuffer(raw, dtype=np.float32).reshape(-1, vector_size + 1)[:, :-1].astype(np.float64)
                for at in range(0, len(vectors), 10_000):
                    some = vectors[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(some), pa.int32()), pa.array(np.arange(at, at + len(some)), pa.int32()),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * vector_size, pa.int32()), pa.array(some.ravel()))],
                        names=["shard", "row", "vector"])

    found = state.where("centre").select("shard", "vectors").mapInArrow(read_out, "shard int, row int, vector array<double>")
    return vocabulary.join(found, ["shard", "row"]).select("word", "count", "vector")
