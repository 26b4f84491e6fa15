"""Saving and loading fitted models as a folder of Parquet tables.

A model is a set of named small DataFrames (weights, dictionary, IDF
weights, class likelihoods, scaler statistics).  All parts of one model are
written to, and read back from, the same folder, so a reload always sees a
consistent set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_model(folder: str, parts: dict[str, DataFrame], mode: str = "errorifexists") -> str:
    """Write every part to ``<folder>/<name>``; returns the folder."""
    for name, df in parts.items():
        df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}")
    return folder


def load_model(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Read back the named parts written by ``save_model``."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (lineage cut)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
