"""Jobs write below the folder the session names in spark.checkpoint.dir."""

from __future__ import annotations

from ferrule.workspace import new_run_dir, work_root


def test_work_root_comes_from_the_session(spark):
    root = work_root(spark)
    assert root.rstrip("/").endswith("checkpoints") or root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
