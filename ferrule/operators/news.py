"""Headline corpus: parsing, tokens, hashed term counts, IDF and TF-IDF.

Raw lines are ``(line_no, line)``.  A line splits on tabs into at least five
parts; part 1 is the title and part 4 the category code.  Everything up to
the TF-IDF table stays row-local (no shuffle): a line's tokens, buckets and
bucket counts are computed inside the row with array functions, and only
the IDF document frequencies are aggregated, which produces at most
``num_buckets`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.holdout import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, in_train
from ferrule.functions.text import split_dropping_trailing, tokenize
from ferrule.operators.common import broadcast_bounded, exploded

NUM_BUCKETS = 10_000
MIN_FIELDS = 5
STORY_FIELD = 5
TIME_FIELD = 7  # publication time in milliseconds

# Category codes and their numeric labels; any other code is label -1.0.
CATEGORY_LABELS = {"b": 0.0, "t": 1.0, "e": 2.0, "m": 3.0}
UNKNOWN_LABEL = -1.0

# Names of the numeric labels; any other label is "unknown".
LABEL_NAMES = {0.0: "business", 1.0: "science and technology", 2.0: "entertainment", 3.0: "health"}
UNKNOWN_NAME = "unknown"


def encode_category(code):
    """Category code to label: b 0, t 1, e 2, m 3, anything else -1."""
    expr = F.lit(UNKNOWN_LABEL)
    for k, v in reversed(list(CATEGORY_LABELS.items())):
        expr = F.when(code == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def decode_label(label):
    """Label to category name; anything else is ``unknown``; null stays null."""
    expr = F.lit(UNKNOWN_NAME)
    for k, v in reversed(list(LABEL_NAMES.items())):
        expr = F.when(label == F.lit(k), F.lit(v)).otherwise(expr)
    return F.when(label.isNull(), F.lit(None).cast("string")).otherwise(expr)


def split_news_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into ``(line_no, title, category, label)``.

    Returns the parsed rows and the quarantine ``(line_no, n_fields, line)``
    of lines with fewer than five tab-separated parts (blank lines included).
    Works on batch and streaming DataFrames alike.
    """
    parts = split_dropping_trailing(F.col("line"), "\t")
    with_parts = lines.select("line_no", "line", parts.alias("parts"))
    parsed = (with_parts.where(F.size("parts") >= MIN_FIELDS)
              .select("line_no",
                      F.get(F.col("parts"), 1).alias("title"),
                      F.get(F.col("parts"), 4).alias("category"))
              .withColumn("label", encode_category(F.col("category"))))
    quarantine = (with_parts.where(F.size("parts") < MIN_FIELDS)
                  .select("line_no", F.size("parts").alias("n_fields"), "line"))
    return parsed, quarantine


def parse_news_lines(lines: DataFrame) -> DataFrame:
    return split_news_lines(lines)[0]


def news_quarantine(lines: DataFrame) -> DataFrame:
    return split_news_lines(lines)[1]


def with_tokens(rows: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``tokens`` and ``n_tokens`` (a null title has null tokens)."""
    return (rows.withColumn("tokens", tokenize(F.col(title_col)))
                .withColumn("n_tokens", F.size("tokens")))


def bucket_of(term, num_buckets: int = NUM_BUCKETS):
    """Murmur3 (seed 42) hash of the term's UTF-8 bytes, made non-negative mod n."""
    return F.pmod(F.hash(term), F.lit(num_buckets))


def bucket_counts(tokens, num_buckets: int = NUM_BUCKETS):
    """Row-local term counts: ``array<struct<bucket int, count double>>``.

    The row's buckets are sorted, so equal ones stand together; a bucket's count
    is the distance from its first place to the next bucket's.  Repeated tokens
    and colliding terms add up without any shuffle, in O(k log k) per row.
    """
    def first_places(s):
        return F.filter(F.transform(s, lambda b, i: F.when((i == 0) | (b != F.get(s, i - 1)), i)), lambda i: i.isNotNull())

    def runs(s, places):
        return F.transform(places, lambda at, i: F.struct(
            F.get(s, at).alias("bucket"), (F.coalesce(F.get(places, i + 1), F.size(s)) - at).cast("double").alias("count")))

    # An array of one element names a value, so that it is computed once.
    s = F.sort_array(F.transform(tokens, lambda t: bucket_of(t, num_buckets)))
    return F.flatten(F.transform(F.array(s), lambda s: F.flatten(
        F.transform(F.array(first_places(s)), lambda places: runs(s, places)))))


def with_terms(rows: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``terms`` (row-local bucket counts) to rows that have ``tokens``."""
    return rows.withColumn("terms", bucket_counts(F.col("tokens"), num_buckets))


def explode_terms(rows: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Long form ``(*keep, bucket, count)``: one row per line and bucket used."""
    return (rows.select(*keep, exploded("terms").alias("t"))
                .select(*keep, F.col("t.bucket").alias("bucket"), F.col("t.count").alias("count")))


def fit_idf(rows: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """IDF of every bucket over all rows: ``(bucket, df, idf)``.

    ``m`` counts every row (rows without tokens too); ``df`` is the number of
    rows with a token in the bucket; ``idf = ln((m + 1) / (df + 1))``.  The
    document frequencies are partially aggregated before the shuffle, so at
    most ``num_buckets`` rows per partition cross the network.
    """
    doc_freq = (rows.select(F.explode(F.transform("terms", lambda t: t["bucket"])).alias("bucket"))
                    .groupBy("bucket").agg(F.count(F.lit(1)).alias("df")))
    return idf_table(doc_freq, rows.count(), num_buckets)


def idf_table(doc_freq: DataFrame, m: int, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``(bucket, df, idf)`` of every bucket from the ``df`` of those used by ``m`` rows."""
    all_buckets = doc_freq.sparkSession.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(broadcast_bounded(doc_freq, num_buckets), "bucket", "left")
            .select("bucket",
                    F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"))
            .withColumn("idf", F.log(F.lit(float(m + 1)) / (F.col("df") + F.lit(1)).cast("double"))))


def tfidf_terms(rows: DataFrame, idf: DataFrame, keep: tuple[str, ...] = ("line_no",),
                num_buckets: int = NUM_BUCKETS, outer: bool = False) -> DataFrame:
    """``(*keep, bucket, value)`` with value = count x idf, no normalization.

    With ``outer=True`` a row without tokens keeps one row with null bucket
    and value, so that scoring still sees it.
    """
    terms = F.explode_outer("terms") if outer else exploded("terms")
    long = (rows.select(*keep, terms.alias("t"))
                .select(*keep, F.col("t.bucket").alias("bucket"), F.col("t.count").alias("count")))
    weights = broadcast_bounded(idf.select("bucket", "idf"), num_buckets)
    return (long.join(weights, "bucket", "left")
                .select(*keep, "bucket", (F.col("count") * F.col("idf")).alias("value")))


def with_split(rows: DataFrame, key: str = "line_no", seed: int = DEFAULT_SEED,
               train_fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    return rows.withColumn("in_train", in_train(F.col(key), seed, train_fraction))


def vocabulary_size(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per label and overall: exact line count, approximate distinct tokens.

    One ``rollup`` over the exploded tokens: ``posexplode_outer`` keeps one
    row for a line without tokens, and lines are counted on their first
    position.  The distinct count is a HyperLogLog++ sketch, merged
    map-side, so the shuffle carries one sketch per label and partition.
    """
    tokens = rows.select("label", F.posexplode_outer("tokens").alias("pos", "token"))
    return (tokens.rollup("label")
            .agg(F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).cast("bigint").alias("n_lines"),
                 F.approx_count_distinct("token", relative_error).cast("double").alias("distinct_tokens")))
