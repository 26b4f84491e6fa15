"""Previews, samples and approximate quantiles of raw inputs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def line_preview(lines: DataFrame, n: int = 10, key: str = "line_no", text: str = "line") -> DataFrame:
    """Total row count and the first ``n`` rows by ``key``, ranked from 1.

    The first rows come from a top-n per partition (``orderBy().limit()``
    plans as a take-ordered), not a global sort; the count is one aggregate.
    """
    total = lines.count()
    first = lines.select(key, text).orderBy(key).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(key)).cast("int"))
    return ranked.select("rank", key, text, F.lit(total).cast("bigint").alias("n_lines"))


def first_line_summary(lines: DataFrame, key: str = "line_no", text: str = "line") -> DataFrame:
    """One row: the line count and the line with the smallest key."""
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                     F.min_by(text, key).alias("first_line"))


def _drawn(rows: DataFrame, digest: Column, fraction: float, columns: list[str]) -> DataFrame:
    """Each row as often as a Poisson draw with mean ``fraction`` says, taken from its 64-bit hash."""
    chance = reached = math.exp(-fraction)
    limits = []  # shares of all hashes at which one more draw is made
    while reached < 1 - 1e-15 and len(limits) < 1000:
        limits.append(reached)
        chance *= fraction / len(limits)
        if reached + chance == reached:
            break
        reached += chance
    share = F.shiftrightunsigned(digest, 11) / float(1 << 53)
    draws = F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit <= F.col("_share")))
    return (rows.withColumn("_share", share).where(F.col("_share") >= limits[0]).withColumn("_draws", draws)
            .withColumn("_draw", F.explode(F.sequence(F.lit(1), F.col("_draws")))).select(*columns))


def sample_file_rows(table: DataFrame, fraction: float = 0.01, seed: int = 123) -> DataFrame:
    """Sample with replacement the rows of a table as read from Parquet files.

    The draw is a hash of the seed and the row's place in its file, so repeated
    rows are drawn one by one, nothing is shuffled, and the sample is the same
    however Spark splits the files.  See `bootstrap_sample` for other tables.
    """
    digest = F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row"))
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return _drawn(placed, digest, fraction, table.columns)


def bootstrap_sample(df: DataFrame, fraction: float = 0.01, seed: int = 123) -> DataFrame:
    """Sample with replacement: each row drawn a Poisson(fraction) number of times.

    The draw is a hash of the seed, the row's values and, for repeated rows,
    the number of the copy, so the sample is the same under any partitioning.
    Telling copies apart shuffles the whole table.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    digest = F.xxhash64(F.lit(seed), "_copy", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    return _drawn(copies, digest, fraction, df.columns)


def approx_deciles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """``(column, q, value, n)`` for q = 0.1 .. 0.9, rank error about 1/accuracy.

    One aggregate with a quantile sketch per column; sketches merge
    map-side, so nothing is sorted.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    aggs += [F.percentile_approx(c, qs, accuracy).alias(f"q_{c}") for c in columns]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"),
                              F.element_at(F.col(f"q_{c}"), i + 1).cast("double").alias("value"))
                     for c in columns for i, q in enumerate(qs)])
    return wide.select("n", F.explode(rows).alias("r")).select("r.column", "r.q", "r.value", "n")
