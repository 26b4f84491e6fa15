"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, from links ``(a, b)`` of longs.

    ``root`` is the smallest node of the component.  Each pass hangs every
    node's larger neighbours, then its smaller ones, on the smallest of them
    (Kiveris et al., 2014); passes grow with the logarithm of the component
    size.  Passes are written below the session's shared folder, so a lost
    executor costs at most one pass.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{step}")
        frame = spark.read.parquet(f"{folder}/{step}")
        return frame, tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # a > b in every link
    edges, state = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), 0)
    step = 0
    while True:
        step += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        edges, now = stored(small, step)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
