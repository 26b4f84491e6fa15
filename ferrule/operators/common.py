"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.workspace import stored

# Largest row count a side may have to be broadcast by an explicit hint.
# Model tables are bounded by construction (buckets x classes, dictionary
# size); beyond this the hint is left out and Spark picks a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over the session's cores when it has fewer partitions.

    Row-heavy parsing (regexes, tokenizing, hashing) then uses every core
    even on a small file; an input that already has at least as many
    partitions as cores (any large scan) is returned as it is, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def broadcast_bounded(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast only when the side's row count is known to be small."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


def exploded(column: str) -> Column:
    """``explode`` for an array column that takes time to compute.

    For a plain column Spark first filters out rows with empty arrays, and
    computes the column once more for that.
    """
    return F.explode(F.coalesce(F.col(column), F.array()))


def numbered(rows: DataFrame, *order: str, name: str) -> DataFrame:
    """Add each row's place in the given order, from 0, without sorting in one task.

    Rows are sorted by ranges and written; a row's place is its place in its
    range plus the rows of all ranges before, of which there are few.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, 33)
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (ranges.groupBy(part.alias("_part")).count()
              .select("_part", (F.coalesce(before, F.lit(0)) - F.shiftleft("_part", 33)).alias("_shift")))
    return (ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col(name) + F.col("_shift")).drop("_part", "_shift"))
