"""Streaming jobs: every line once, also across a stop and restart."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from ferrule.sources.tables import read_table
from ferrule.streaming.headlines import start_headline_ingest


def _split_source(spark, small_dir, folder, parts=4):
    lines = read_table(spark, small_dir, "news_lines")
    for i in range(parts):
        (lines.where(F.col("line_no") % parts == i).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i}")))
    src = os.path.join(folder, "source")
    os.makedirs(src)
    for i in range(parts):
        part_dir = os.path.join(folder, f"part{i}")
        for f in os.listdir(part_dir):
            if f.endswith(".parquet"):
                os.link(os.path.join(part_dir, f), os.path.join(src, f"news_lines-{i}.parquet"))
    return src, lines


def test_ingest_resumes_without_duplicates(spark, small_dir, scratch):
    src, lines = _split_source(spark, small_dir, scratch)
    out = os.path.join(scratch, "out")
    # First run: one file per micro-batch, stopped after its first batches.
    first = start_headline_ingest(spark, src, out, max_files_per_trigger=1, available_now=False,
                                  processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not all(q.lastProgress for q in first):
        time.sleep(0.5)
    for q in first:
        q.stop()
    # Restart on the same folders: drains the rest from the checkpoint.
    for q in start_headline_ingest(spark, src, out, max_files_per_trigger=1):
        q.awaitTermination()
    parsed = spark.read.parquet(os.path.join(out, "parsed"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    from ferrule.operators.news import split_news_lines
    expected, expected_q = split_news_lines(lines)
    assert parsed.count() == expected.count() == parsed.select("line_no").distinct().count()
    assert parsed.exceptAll(expected.select(*parsed.columns)).count() == 0
    assert quarantine.count() == expected_q.count()


def test_scoring_stream_resumes_and_matches_batch_scoring(spark, small_dir, scratch):
    from ferrule.operators import bayes, news
    from ferrule.plans.headlines import load_headline_model, run_headline_job
    from ferrule.streaming.headlines import read_scored, start_headline_scoring

    src, lines = _split_source(spark, small_dir, scratch)
    job = run_headline_job(spark, os.path.join(small_dir, "news_lines.parquet"), os.path.join(scratch, "job"))
    out = os.path.join(scratch, "scored")
    query, scorer = start_headline_scoring(spark, src, job["model"], out, max_files_per_trigger=1,
                                           available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not query.lastProgress:
        time.sleep(0.5)
    query.stop()
    scorer.close()
    query, scorer = start_headline_scoring(spark, src, job["model"], out, max_files_per_trigger=1)
    query.awaitTermination()
    scorer.close()
    got = read_scored(spark, out)
    idf, model = load_headline_model(spark, job["model"])
    rows = news.with_terms(news.with_tokens(news.parse_news_lines(lines)))
    expected = bayes.score_rows(rows, idf, model, keep=("line_no", "label")).select("line_no", "label", "prediction")
    assert got.count() == expected.count() == got.select("line_no").distinct().count()
    assert got.select("line_no", "label", "prediction").exceptAll(expected).count() == 0
