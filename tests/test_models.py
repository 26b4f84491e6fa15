"""Queries without SQL: checked against exact computations on the same rows."""

from __future__ import annotations

import math

import pytest

from ferrule.plans import evergreen, rental


def test_score_areas_within_two_percent_of_exact(spark, small_dir):
    from ferrule.functions.vectors import dot_sql, sigmoid_sql
    from pyspark.sql import functions as F
    points = evergreen.page_points(evergreen.read_table(spark, small_dir, "page_lines"))
    w, _ = evergreen.fit_single(points)
    rows = (points.where(~F.col("in_train"))
            .select("label", F.expr(sigmoid_sql(dot_sql("features", w.tolist()))).alias("s")).collect())
    got = evergreen.evergreen_score_areas_approx(spark, small_dir).first()
    assert got["n_test"] == len(rows)
    pos = sum(1 for r in rows if r["label"] > 0.5)
    neg = len(rows) - pos
    if pos == 0 or neg == 0:
        assert got["area_under_roc"] == (0.0 if pos == 0 else 1.0)
        return
    tp = fp = 0
    roc = pr = 0.0
    ptpr = pfpr = 0.0
    prec0 = 1.0
    for s in sorted({r["s"] for r in rows}, reverse=True):
        tp += sum(1 for r in rows if r["s"] == s and r["label"] > 0.5)
        fp += sum(1 for r in rows if r["s"] == s and r["label"] <= 0.5)
        tpr, fpr, prec = tp / pos, fp / neg, tp / (tp + fp)
        roc += (fpr - pfpr) * (tpr + ptpr) / 2
        pr += (tpr - ptpr) * (prec + prec0) / 2
        ptpr, pfpr, prec0 = tpr, fpr, prec
    assert abs(got["area_under_roc"] - roc) <= 0.02 * roc
    assert abs(got["area_under_pr"] - pr) <= 0.02 * pr


def test_tree_job_agrees_with_its_predictions(spark, small_dir):
    job = rental.rental_tree_job(spark, small_dir).first()
    preds = rental.rental_tree_predictions(spark, small_dir).collect()
    mse = sum((r["label"] - r["prediction"]) ** 2 for r in preds) / len(preds)
    assert job["n_test"] == len(preds)
    assert job["mse"] == pytest.approx(mse, rel=1e-9)
    assert job["rmse"] == pytest.approx(math.sqrt(mse), rel=1e-9)


def test_encoding_comparison_and_sweep_shapes(spark, small_dir):
    comp = {r["encoding"]: r for r in rental.rental_encoding_comparison(spark, small_dir).collect()}
    assert set(comp) == {"ordinal", "one_hot"}
    assert comp["ordinal"]["n_test"] == comp["one_hot"]["n_test"]
    one_hot_job = rental.rental_tree_job(spark, small_dir).first()
    assert comp["one_hot"]["mse"] == pytest.approx(one_hot_job["mse"], rel=1e-12)
    sweep = rental.rental_tree_sweep(spark, small_dir).collect()
    assert sorted((r["max_depth"], r["max_bins"]) for r in sweep) == sorted(
        (d, b) for d in (5, 8, 10, 12) for b in (32, 16, 8))
    ten_eight = [r for r in sweep if (r["max_depth"], r["max_bins"]) == (10, 8)][0]
    assert ten_eight["mse"] == pytest.approx(one_hot_job["mse"], rel=1e-12)
