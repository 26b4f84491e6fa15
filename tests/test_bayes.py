"""Naive Bayes fit and scoring on hand-built term tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ferrule.operators import bayes, news


def _rows(spark):
    # Three rows with counts [1,5,0], [2,5,0], [3,5,3] in buckets 0, 1, 2.
    data = [(0, 0.0, [(0, 1.0), (1, 5.0)]), (1, 1.0, [(0, 2.0), (1, 5.0)]), (2, 1.0, [(0, 3.0), (1, 5.0), (2, 3.0)])]
    return spark.createDataFrame(data, "line_no bigint, label double, terms array<struct<bucket:int,count:double>>")


def test_idf_of_known_rows(spark):
    idf = {r["bucket"]: r["idf"] for r in news.fit_idf(_rows(spark), num_buckets=4).collect()}
    assert idf[0] == pytest.approx(0.0) and idf[1] == pytest.approx(0.0)
    assert idf[2] == pytest.approx(math.log(2)) and idf[3] == pytest.approx(math.log(4))


def test_model_of_known_rows(spark):
    rows = _rows(spark)
    ones = spark.range(4).select(F.col("id").cast("int").alias("bucket"), F.lit(1.0).alias("idf"))
    values = news.tfidf_terms(rows, ones, keep=("label",), num_buckets=4)
    stats = bayes.class_stats(rows.select("label"), values, num_buckets=3)
    model = {(r["label"], r["bucket"]): r for r in bayes.model_table(stats, 1.0).collect()}
    assert model[(0.0, 0)]["log_prior"] == pytest.approx(math.log(2 / 5))
    got = [model[(0.0, j)]["log_likelihood"] for j in range(3)]
    assert got == pytest.approx([math.log(2 / 9), math.log(6 / 9), math.log(1 / 9)])
    assert len(model) == 2 * 3


def test_scoring_picks_best_and_breaks_ties_low(spark):
    rows = _rows(spark)
    ones = spark.range(3).select(F.col("id").cast("int").alias("bucket"), F.lit(1.0).alias("idf"))
    values = news.tfidf_terms(rows, ones, keep=("label",), num_buckets=3)
    stats = bayes.class_stats(rows.select("label"), values, num_buckets=3)
    model = bayes.BayesModel.from_stats(stats, 1.0)
    empty = spark.createDataFrame([(9, None)], "line_no bigint, terms array<struct<bucket:int,count:double>>")
    scored = bayes.score_rows(empty, ones, model).first()
    # No tokens: the prior alone decides (class 1 has two rows of three).
    assert scored["prediction"] == 1.0
    tie = bayes.best_label([F.lit(-1.0), F.lit(-1.0)], [0.0, 3.0])
    assert spark.range(1).select(tie.alias("p")).first()["p"] == 0.0


def test_sweep_equals_separate_fits(spark):
    rows = _rows(spark)
    ones = spark.range(3).select(F.col("id").cast("int").alias("bucket"), F.lit(1.0).alias("idf"))
    values = news.tfidf_terms(rows, ones, keep=("label",), num_buckets=3)
    stats = bayes.class_stats(rows.select("label"), values, num_buckets=3)
    swept = {(r["lambda"], r["line_no"]): r["prediction"]
             for r in bayes.sweep_predictions(rows, ones, stats, [0.01, 1.0]).collect()}
    for lam in (0.01, 1.0):
        single = bayes.score_rows(rows, ones, bayes.BayesModel.from_stats(stats, lam)).collect()
        for r in single:
            assert swept[(lam, r["line_no"])] == r["prediction"]
