"""Evaluation aggregates on small hand-built inputs, and the binned areas
against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import functions as F

from ferrule.operators import metrics


def _pairs(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


def test_hard_metrics_known_counts(spark):
    r = metrics.hard_binary_metrics(_pairs(spark, 4, 2, 1, 5)).first()
    assert r["n_test"] == 12
    assert r["accuracy"] == pytest.approx(0.75)
    assert r["area_under_roc"] == pytest.approx(0.757143, abs=1e-6)
    assert r["area_under_pr"] == pytest.approx(0.775, abs=1e-9)


def test_hard_metrics_single_class_and_empty(spark):
    assert metrics.hard_binary_metrics(_pairs(spark, 0, 2, 0, 3)).first()["area_under_roc"] == 0.0
    assert metrics.hard_binary_metrics(_pairs(spark, 3, 0, 1, 0)).first()["area_under_roc"] == 1.0
    empty = metrics.hard_binary_metrics(_pairs(spark, 0, 0, 0, 0)).first()
    assert empty["accuracy"] is None and empty["area_under_roc"] is None and empty["area_under_pr"] is None


def test_nothing_predicted_positive_uses_precision_one(spark):
    r = metrics.hard_binary_metrics(_pairs(spark, 0, 0, 2, 2)).first()
    assert r["area_under_pr"] == pytest.approx((1.0 + 0.5) / 2)


def test_regression_errors(spark):
    df = spark.createDataFrame([(3.0, 1.0), (0.0, 0.0)], "label double, prediction double")
    r = metrics.regression_errors(df).first()
    assert (r["mse"], r["mae"]) == (2.0, 1.0)
    assert r["rmse"] == pytest.approx(math.sqrt(2))
    assert r["rmsle"] == pytest.approx(0.490129, abs=1e-6)
    assert r["n_invalid"] == 0


def test_rmsle_invalid_predictions(spark):
    nan = metrics.regression_errors(spark.createDataFrame([(3.0, -2.0), (1.0, -1.0)], "label double, prediction double")).first()
    assert math.isnan(nan["rmsle"]) and nan["n_invalid"] == 2
    inf = metrics.regression_errors(spark.createDataFrame([(3.0, -1.0), (1.0, 1.0)], "label double, prediction double")).first()
    assert inf["rmsle"] == float("inf") and inf["n_invalid"] == 1


def test_legacy_auc_example(spark):
    pairs = [(0.0, 0.0), (1.0, 2.0), (2.0, 0.0), (3.0, 3.0), (0.0, 1.0), (2.0, 2.0)]
    df = spark.createDataFrame([("g",) + p for p in pairs], "g string, label double, prediction double")
    assert metrics.legacy_auc(df, ["g"]).first()["area_under_roc"] == pytest.approx(0.625)


def test_match_counts_and_class_code_errors(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (2.0, 2.0), (-1.0, 0.0)], "label double, prediction double")
    got = {r["label"]: (r["n"], r["n_match"]) for r in metrics.match_counts(df).collect()}
    assert got == {0.0: (2, 1), 2.0: (1, 1), -1.0: (1, 0)}
    e = metrics.class_code_errors(df).first()
    assert (e["n_test"], e["n_match"]) == (4, 2)
    assert e["mse"] == pytest.approx(0.5)


def _exact_areas(scores, labels):
    pts = sorted(set(scores), reverse=True)
    p = sum(labels)
    n = len(labels) - p
    tp = fp = 0
    roc = pr = 0.0
    prev_tpr = prev_fpr = 0.0
    prev_rec, prev_prec = 0.0, 1.0
    for s in pts:
        tp += sum(1 for x, y in zip(scores, labels) if x == s and y == 1)
        fp += sum(1 for x, y in zip(scores, labels) if x == s and y == 0)
        tpr, fpr = tp / p, fp / n
        roc += (fpr - prev_fpr) * (tpr + prev_tpr) / 2
        prec = tp / (tp + fp)
        pr += (tpr - prev_rec) * (prec + prev_prec) / 2
        prev_tpr, prev_fpr, prev_rec, prev_prec = tpr, fpr, tpr, prec
    return roc, pr


def test_score_areas_match_a_plain_walk(spark):
    rng = random.Random(7)
    labels = [1 if rng.random() < 0.4 else 0 for _ in range(3000)]
    scores = [min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.2))) for y in labels]
    scores = [round(s, 3) for s in scores]  # ties on purpose
    df = spark.createDataFrame(list(zip([float(y) for y in labels], scores)), "label double, score double")
    got = metrics.score_areas(df).first()
    roc, pr = _exact_areas(scores, labels)
    assert got["n_test"] == 3000
    assert abs(got["area_under_roc"] - roc) <= 1e-9
    assert abs(got["area_under_pr"] - pr) <= 1e-9


def test_score_areas_with_rare_positives(spark):
    df = spark.range(50_000).select((F.col("id") >= 49_992).cast("double").alias("label"),
                                    (F.col("id") / 50_000).alias("score"))
    got = metrics.score_areas(df).first()
    assert (got["area_under_roc"], got["area_under_pr"]) == (1.0, 1.0)
