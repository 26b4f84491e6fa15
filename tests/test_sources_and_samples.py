"""Round trips of the readers and model folders; samples, sketches, trees."""

from __future__ import annotations

import csv
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ferrule.functions.text import strip_control
from ferrule.operators import news, rental, sampling
from ferrule.plans import headlines
from ferrule.sources.csv_files import read_header_csv
from ferrule.sources.lines import read_lines
from ferrule.sources.models import load_model, save_model
from ferrule.sources.tables import (LINES_SCHEMA, RENTAL_COLUMNS, RENTAL_SCHEMA, read_stream_table, read_table,
                                    read_text_lines, write_text_lines)


def test_text_lines_round_trip(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "page_lines")
    path = os.path.join(scratch, "pages.tsv")
    write_text_lines(lines.orderBy("line_no").coalesce(1), path)
    back = read_lines(spark, path)
    assert back.count() == lines.count()
    got = [r["line"] for r in back.orderBy("line_no").collect()]
    # Text files split records on \n, \r and \r\n; compare the lines without them.
    assert [g.rstrip("\r") for g in got] == [r["line"].rstrip("\r") for r in lines.orderBy("line_no").collect()]


def test_header_csv_reads_every_column_as_string(spark, scratch):
    path = os.path.join(scratch, "hour.csv")
    with open(path, "w") as f:
        f.write(",".join(RENTAL_COLUMNS) + "\n")
        f.write("1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16\n")
        f.write("2,2011-01-01, 1,0,1,07,0,6,0,1,0.22,0.2727,,0,8,32,40\n")
    df = read_header_csv(spark, path, RENTAL_SCHEMA)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 17
    rows = df.orderBy("instant").collect()
    assert rows[1]["hr"] == "07" and rows[1]["hum"] is None
    valid, quarantine = rental.split_valid_rows(df)
    assert valid.count() == 1 and quarantine.first()["failed_column"] == "hum"


def test_large_csv_files_are_read_by_many_tasks(spark, scratch):
    """Made-up values with quotes, commas and line breaks, in files cut at every few hundred bytes."""
    draw = random.Random(8)
    parts = ["a", "7", " ", ",", '"', "\n", "\r\n", "é", "\n\n", '""', "long " * 40]
    schema = StructType([StructField(c, StringType()) for c in "abc"])
    rows = [tuple("".join(draw.choice(parts) for _ in range(draw.randint(0, 6))) for _ in "abc") for _ in range(1500)]
    rows += [("x", "line\n" * 2000, "y"), ("", "", "z")]
    os.makedirs(f"{scratch}/csv")
    for name, some, end in (("a", rows[:900], "\n"), ("b", rows[900:], "\r\n"), ("none", [], "\n")):
        with open(f"{scratch}/csv/{name}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=end).writerows([("a", "b", "c"), *some])
    want = Counter(tuple(v or None for v in row) for row in rows)
    for size in ("128m", "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            read = read_header_csv(spark, f"{scratch}/csv", schema)
            assert Counter(map(tuple, read.collect())) == want
            tasks = spark.read.text(f"{scratch}/csv").rdd.getNumPartitions()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 50


def test_model_folder_round_trip(spark, scratch):
    parts = {"weights": spark.createDataFrame([(0, 0.1 + 0.2), (1, -1e-300)], "j int, weight double"),
             "dictionary": spark.createDataFrame([("hr", "07", 3)], "column string, value string, idx bigint")}
    folder = save_model(os.path.join(scratch, "model"), parts)
    back = load_model(spark, folder, ["weights", "dictionary"])
    assert sorted(back["weights"].collect()) == sorted(parts["weights"].collect())
    assert back["dictionary"].collect() == parts["dictionary"].collect()


def test_headline_model_reload_scores_identically(spark, small_dir):
    rows = headlines.news_bayes_model_roundtrip(spark, small_dir).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] and r["same_model"] for r in rows)


def test_previews(spark, small_dir):
    p = headlines.news_preview(spark, small_dir).first()
    lines = read_table(spark, small_dir, "news_lines")
    assert p["n_lines"] == lines.count()
    assert p["first_line"] == lines.orderBy("line_no").first()["line"]
    page = sampling.line_preview(read_table(spark, small_dir, "page_lines"), 10).collect()
    assert [r["rank"] for r in page] == list(range(1, 11))


def test_bootstrap_sample_size_and_repeatability(spark, small_dir):
    records = read_table(spark, small_dir, "rental_hours")
    n = records.count()
    a = sampling.bootstrap_sample(records)
    b = sampling.bootstrap_sample(records.repartition(5))
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(records.join(a.select("instant").distinct(), "instant").select(*records.columns)).count() == 0


def test_bootstrap_draws_repeated_rows_one_by_one(spark):
    rows = spark.createDataFrame([("x", None)] * 4000 + [("y", "z")] * 4000, "a string, b string")
    drawn = {r["a"]: r["count"] for r in sampling.bootstrap_sample(rows, 0.5).groupBy("a").count().collect()}
    assert all(1800 < n < 2200 for n in drawn.values()) and len(drawn) == 2


def test_file_rows_are_sampled_without_a_shuffle_and_alike_at_any_split(spark, scratch):
    rows = spark.createDataFrame([("x", None)] * 8000 + [("y", "z")] * 8000, "a string, b string")
    rows.repartition(3).write.option("parquet.block.size", 1024).parquet(f"{scratch}/rows")
    samples = []
    for size in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            sample = sampling.sample_file_rows(spark.read.parquet(f"{scratch}/rows"), 0.5)
            assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()
            samples.append({r["a"]: r["count"] for r in sample.groupBy("a").count().collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and all(3700 < n < 4300 for n in samples[0].values()) and len(samples[0]) == 2


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    texts = [f"line {i}" for i in range(5000)]
    os.makedirs(f"{scratch}/text")
    for name, part in (("a", texts[:3000]), ("b", texts[3000:])):
        with open(f"{scratch}/text/{name}.txt", "w") as out:
            out.write("\n".join(part) + "\n")
    for size in ("128m", "5k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = {r["line_no"]: r["line"] for r in read_text_lines(spark, f"{scratch}/text").collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert got == dict(enumerate(texts))


def test_long_runs_of_inner_spaces_are_trimmed_quickly(spark):
    line = "x" + " " * 1_000_000 + "y  "
    row = spark.createDataFrame([(line,)], "s string").select(strip_control(F.col("s")).alias("t")).first()
    assert row["t"] == line[:-2]


def test_streams_read_a_table_that_is_a_folder(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "news_lines")
    lines.repartition(3).write.parquet(f"{scratch}/in/news_lines.parquet")
    lines.limit(5).write.parquet(f"{scratch}/in/news_lines_old.parquet")
    for folder in (f"{scratch}/in", small_dir):
        stream = read_stream_table(spark, folder, "news_lines", LINES_SCHEMA)
        name = "folder_stream"
        query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination(120)
        assert spark.table(name).count() == lines.count()


def test_deciles_within_rank_error(spark, small_dir):
    from ferrule.plans.rental import rental_feature_quantiles_approx, rental_valid_rows
    valid = rental_valid_rows(spark, small_dir).collect()
    n = len(valid)
    for r in rental_feature_quantiles_approx(spark, small_dir).collect():
        values = sorted(row[r["column"]] for row in valid)
        below = sum(1 for v in values if v < r["value"])
        upto = sum(1 for v in values if v <= r["value"])
        target = r["q"] * n
        assert r["n"] == n
        assert below + 1 - 0.01 * n - 1 <= target <= upto + 0.01 * n + 1


def test_vocabulary_estimate_close_to_exact(spark, small_dir):
    rows = news.with_tokens(headlines.news_line_fields(spark, small_dir))
    approx = {r["label"]: r for r in news.vocabulary_size(rows).collect()}
    exact = {r["label"]: r["d"] for r in rows.select("label", F.explode("tokens").alias("t"))
             .groupBy("label").agg(F.countDistinct("t").alias("d")).collect()}
    exact[None] = rows.select(F.explode("tokens").alias("t")).distinct().count()
    for label, d in exact.items():
        assert abs(approx[label]["distinct_tokens"] - d) <= 0.05 * d
    assert approx[None]["n_lines"] == rows.count()


def test_news_split_is_stable_under_repartitioning(spark, small_dir):
    base = headlines.news_train_test_split(spark, small_dir)
    shuffled = news.with_split(headlines.news_line_fields(spark, small_dir).repartition(5)).select("line_no", "in_train")
    assert base.exceptAll(shuffled).count() == 0 and base.count() == shuffled.count()
    counts = {r["in_train"]: r["count"] for r in base.groupBy("in_train").count().collect()}
    assert 0.7 < counts[True] / base.count() < 0.9
    ids = spark.range(1000).select(F.col("id").alias("line_no"))
    assert news.with_split(ids).where("in_train").count() == 782
