"""Where jobs put the tables they write.

Jobs write intermediate and output tables below a shared folder. On a cluster
that folder is the one named by ``spark.checkpoint.dir`` (it must be visible to
every executor); it is read from the session.  Only a local-mode session
without that setting gets a fresh folder of its own, created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write below, from the session's settings."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ferrule-work-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the session a folder that every "
        "executor can read and write"
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's table below the work root and return it read back."""
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path below the work root that no earlier run has used."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
