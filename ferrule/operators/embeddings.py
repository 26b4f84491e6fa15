"""Word vectors from tokenized titles, and nearest words by cosine.

Vectors are learned with Spark ML's skip-gram Word2Vec.  The similar-word
lookup deals queries and vocabulary out in blocks that meet in a grid.  A cell
multiplies its two blocks and keeps the ``k`` best words of each query, so no
rows of pairs are made, and neither side has to fit in one task or the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.operators.common import exploded
from ferrule.workspace import stored

VECTOR_SIZE = 100
WINDOW_SIZE = 5
MIN_COUNT = 5
MAX_ITER = 1
STEP_SIZE = 0.025
TOP_K = 10
QUERY_BLOCK = 2_000
WORD_BLOCK = 20_000


def word_counts(sentences: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Exact occurrences of every token (empty tokens included)."""
    return (sentences.select(exploded(tokens_col).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def fit_word_vectors(sentences: DataFrame, tokens_col: str = "tokens", vector_size: int = VECTOR_SIZE,
                     window_size: int = WINDOW_SIZE, min_count: int = MIN_COUNT, max_iter: int = MAX_ITER,
                     step_size: float = STEP_SIZE, num_partitions: int | None = None,
                     seed: int = 123) -> DataFrame:
    """``(word, count, vector array<double>)`` for words seen ``min_count`` times.

    Training is spread over ``num_partitions`` tasks (default: the session's
    default parallelism) instead of a single one.  The sentences are written
    once, as they are read for the vocabulary, for training and for the counts.
    """
    spark = sentences.sparkSession
    parts = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    data = stored(sentences.select(F.col(tokens_col).alias("_sentence")), "sentences").where(F.col("_sentence").isNotNull())
    model = Word2Vec(vectorSize=vector_size, windowSize=window_size, minCount=min_count,
                     maxIter=max_iter, stepSize=step_size, numPartitions=parts, seed=seed,
                     inputCol="_sentence", outputCol="_unused").fit(data)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    counts = word_counts(data, "_sentence").where(F.col("count") >= min_count)
    return counts.join(vectors, "word", "inner").select("word", "count", "vector")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _closest(queries: pa.Table, words: pa.Table, k: int) -> pa.Table:
    """The ``k`` words closest to each query within one cell, as ``(query, word, similarity)``."""
    found = [], [], []
    if queries.num_rows and words.num_rows:
        names, asked = np.array(words["word"].to_pylist(), dtype=object), queries["query"].to_pylist()
        a, b = _matrix(queries["vector"]), _matrix(words["vector"])
        length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        for start in range(0, len(a), 100):
            with np.errstate(invalid="ignore", divide="ignore"):  # vectors of length 0 have no cosine
                rough = (a[start:start + 100] @ b.T) / np.outer(length_a[start:start + 100], length_b)
            for i, cosines in enumerate(rough, start):
                usable = np.flatnonzero(np.isfinite(cosines) & (names != asked[i]))
                if len(usable) > k:  # all that rounding could bring among the k best
                    least = np.partition(cosines[usable], len(usable) - k)[len(usable) - k]
                    usable = usable[cosines[usable] >= least - 1e-9]
                # Summed for each word alone, so the value doesn't depend on the blocks.
                exact = (b[usable] * a[i]).sum(axis=1) / (length_a[i] * length_b[usable])
                for cosine, word in sorted(zip((-exact).tolist(), names[usable].tolist()))[:k]:
                    for column, value in zip(found, (asked[i], word, -cosine)):
                        column.append(value)
    return pa.table([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.float64())],
                    names=["query", "word", "similarity"])


def similar_words(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, query_col: str = "query",
                  query_block: int = QUERY_BLOCK, word_block: int = WORD_BLOCK) -> DataFrame:
    """Per distinct query in the vocabulary: the ``k`` closest other words.

    ``(query, rank, word, similarity)``, ordered by similarity descending
    then word ascending.  Queries that are not vocabulary words have no rows.
    The block sizes bound a task's memory and don't change the result.
    """
    asked = stored(queries.select(F.col(query_col).alias("query")).distinct()
                   .join(vectors.select(F.col("word").alias("query"), "vector"), "query"), "query-vectors")
    rows, columns = asked.count() // query_block + 1, vectors.count() // word_block + 1

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return table.select(key, "vector", F.pmod(F.xxhash64(key), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    cells = dealt(asked, "query", "i", rows, "j", columns).groupBy("i", "j").cogroup(
        dealt(vectors, "word", "j", columns, "i", rows).groupBy("i", "j"))
    best = cells.applyInArrow(lambda a, b: _closest(a, b, k), "query string, word string, similarity double")
    w = Window.partitionBy("query").orderBy(F.col("similarity").desc(), F.col("word").asc())
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query", F.col("rank").cast("int"), "word", "similarity"))
