"""Quality rules: boosted trees over statistics of each document's text.

Fixed base rules refuse very short texts and texts that mostly repeat
themselves; what passes them is judged by gradient-boosted trees fitted on
labelled documents.  Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.boosted_trees import BoostedTrees, fit_boosted_trees

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8          # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features of the trees, and how the chance of a good text may move with each.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "distinct_share": 1, "upper_share": -1, "digit_share": -1, "mark_share": -1, "line_words": 0,
}

STATS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField(f, T.DoubleType()) for f in FEATURES])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by a ``window``-word sequence that the text holds twice or more.

    Sequences get exact ids by doubling: ids of pairs, then of pairs of pairs
    (so ``window`` is a power of two).
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    step = 1
    while step < window:
        ids = np.unique(ids[:-step] * (len(words) + 1) + ids[step:], return_inverse=True)[1]
        step *= 2
    twice = np.bincount(ids)[ids] > 1
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[:n] += twice
    edge[window:window + n] -= twice
    return int((np.cumsum(edge)[:-1] > 0).sum())


def text_stats(text: str | None) -> tuple:
    """The counts and features of one text; null is an empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    codes = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    upper, digits, marks = codes[65:91].sum(), codes[48:58].sum(), codes[33:48].sum() + codes[58:65].sum()
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    return (n, chars, symbols, dup_lines, repeats,
            float(np.log1p(n)), chars * per_word, symbols * per_char, dup_lines / max(len(lines), 1),
            repeats * per_word, len(set(words)) * per_word, upper * per_char, digits * per_char,
            marks * per_char, n / max(len(lines), 1))


@F.pandas_udf(STATS_TYPE)
def stats_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_stats(t) for t in batch], columns=[*COUNTS, *FEATURES])


def base_failed(stats: Column) -> Column:
    """Whether the fixed rules refuse a document with these statistics."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees on labelled documents (``doc_id``, ``quality`` 0/1).

    At most ``max_rows`` labelled documents are used, those with the smallest
    hash of ``doc_id``, so the choice is the same in every run.  Rows without
    an id, a label or a text are left out; of repeated labels the lowest counts.
    """
    chosen = (labels.select("doc_id", "quality").dropna()
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").dropna()
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("quality", stats_of("text").alias("s")).select("quality", "s.*")
            .orderBy(F.xxhash64(*COUNTS), *COUNTS).limit(max_rows).toPandas())
    return fit_boosted_trees(rows[list(FEATURES)].to_numpy(dtype=float), rows["quality"].to_numpy(dtype=float),
                             np.array(list(FEATURES.values())))


def good_chance(model: BoostedTrees, stats: Column) -> Column:
    """The model's probability that a document with these statistics is good."""
    @F.pandas_udf(T.DoubleType())
    def chance(features: pd.DataFrame) -> pd.Series:
        return pd.Series(model.probability(features.to_numpy(dtype=float)))

    return chance(F.struct(*[stats[f].alias(f) for f in FEATURES]))


def judge_quality(docs: DataFrame, model: BoostedTrees, *, min_chance: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``chance`` and ``kept``.

    Null and empty texts have no words and fail the base rules.  Rows with
    equal or null ids are judged one by one; other columns are ignored.
    """
    judged = docs.select("doc_id", stats_of("text").alias("s"))
    return (judged.select("doc_id", *[F.col("s")[c].alias(c) for c in COUNTS],
                          base_failed(F.col("s")).alias("base_failed"), good_chance(model, F.col("s")).alias("chance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= min_chance)))


def keep_good(docs: DataFrame, model: BoostedTrees, *, min_chance: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""
    stats = stats_of("text")
    return docs.where(~base_failed(stats) & (good_chance(model, stats) >= min_chance))
