"""The command-line entry point runs a whole job into an output folder."""

from __future__ import annotations

import os

from ferrule.cli import main


def test_pages_job_from_raw_text(spark, small_dir, scratch):
    from ferrule.sources.tables import read_table, write_text_lines
    raw = os.path.join(scratch, "train_noheader.tsv")
    write_text_lines(read_table(spark, small_dir, "page_lines").orderBy("line_no").coalesce(1), raw)
    paths = main(["pages", raw, os.path.join(scratch, "out"), "--model", "logistic"])
    m = spark.read.parquet(paths["metrics"]).first()
    assert m["n_train"] + m["n_test"] > 0
    assert spark.read.parquet(paths["weights"]).count() == 22


def test_demand_job(spark, small_dir, scratch):
    paths = main(["demand", os.path.join(small_dir, "rental_hours.parquet"), os.path.join(scratch, "out"),
                  "--probe-records", os.path.join(small_dir, "probe_records.parquet")])
    assert spark.read.parquet(paths["probe_scores"]).count() == spark.read.parquet(
        os.path.join(small_dir, "probe_records.parquet")).count()
    assert spark.read.parquet(paths["tree_errors"]).count() == 2
