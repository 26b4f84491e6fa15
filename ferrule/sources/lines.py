"""Opening a lines input given as a Parquet table or as a raw text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.sources.tables import read_text_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` from a ``.parquet`` table or a text file / folder of text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "line")
    return read_text_lines(spark, path)
