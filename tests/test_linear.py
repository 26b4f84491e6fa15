"""Gradient descent: shared passes, snapshots, sufficient statistics, and a
cross-check against Spark's own RDD-based SGD trainers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ferrule.operators import linear


def _data(spark, n=200, d=4, seed=3, binary=True):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rng.gauss(0, 1) for _ in range(d)]
        m = 1.5 * x[0] - 2.0 * x[1] + 0.5 * x[2]
        y = (1.0 if m + rng.gauss(0, 0.5) > 0 else 0.0) if binary else m + rng.gauss(0, 0.1)
        rows.append((y, x))
    return spark.createDataFrame(rows, "label double, features array<double>")


def _numpy_descent(X, y, loss, step, reg, iters):
    w = np.zeros(X.shape[1])
    taken = 0
    for t in range(1, iters + 1):
        m = X @ w
        if loss == "logistic":
            r = 1.0 / (1.0 + np.exp(-m)) - y
        elif loss == "hinge":
            z = 2 * y - 1
            r = np.where(z * m < 1, -z, 0.0)
        else:
            r = m - y
        g = (r[:, None] * X).sum(axis=0) / len(y)
        eta = step / np.sqrt(t)
        w_new = w * (1 - eta * reg) - eta * g
        stop = t > 1 and np.linalg.norm(w_new - w) < 0.001 * max(np.linalg.norm(w_new), 1.0)
        w, taken = w_new, t
        if stop:
            break
    return w, taken


@pytest.mark.parametrize("loss,reg", [("logistic", 0.0), ("hinge", 0.01), ("squared", 0.0)])
def test_descend_matches_direct_computation(spark, loss, reg):
    df = _data(spark, binary=loss != "squared")
    rows = df.collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    cand = linear.Candidate("c", "features", loss=loss, step=0.5, reg=reg, iterations=40)
    linear.descend(df, [cand], 4)
    w, taken = _numpy_descent(X, y, loss, 0.5, reg, 40)
    assert cand.steps_taken == taken
    assert cand.weights == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_shared_candidates_equal_separate_fits(spark):
    df = _data(spark)
    together = [linear.Candidate("a", "features", step=1.0, iterations=30, snapshots=(5, 30)),
                linear.Candidate("b", "features", step=0.1, iterations=20)]
    linear.descend(df, together, 4)
    for c, step, iters in ((together[0], 1.0, 30), (together[1], 0.1, 20)):
        alone = linear.Candidate("x", "features", step=step, iterations=iters)
        linear.descend(df, [alone], 4)
        assert c.weights == pytest.approx(alone.weights, rel=1e-12)
    five = linear.Candidate("x", "features", step=1.0, iterations=5)
    linear.descend(df, [five], 4)
    assert together[0].recorded[5][0] == pytest.approx(five.weights, rel=1e-12)


def test_no_rows_gives_zero_weights(spark):
    df = _data(spark).limit(0)
    cand = linear.Candidate("c", "features", iterations=10)
    linear.descend(df, [cand], 4)
    assert cand.steps_taken == 0 and not cand.weights.any()
    w, taken = linear.squared_descent(df, 4)
    assert taken == 0 and not w.any()


def test_sufficient_statistics_equal_row_passes(spark):
    df = _data(spark, binary=False)
    w, taken = linear.squared_descent(df, 4, step=0.05, iterations=60)
    cand = linear.Candidate("c", "features", loss="squared", step=0.05, iterations=60)
    linear.descend(df, [cand], 4)
    assert taken == cand.steps_taken
    assert w == pytest.approx(cand.weights, rel=1e-9, abs=1e-12)


def test_logistic_matches_spark_sgd_trainer(spark):
    mllib = pytest.importorskip("pyspark.mllib.classification")
    from pyspark.mllib.regression import LabeledPoint

    df = _data(spark)
    points = spark.sparkContext.parallelize([LabeledPoint(r["label"], r["features"]) for r in df.collect()], 2)
    ref = mllib.LogisticRegressionWithSGD.train(points, iterations=25, step=1.0, miniBatchFraction=1.0,
                                               regParam=0.0, regType=None, intercept=False)
    cand = linear.Candidate("c", "features", step=1.0, iterations=25)
    linear.descend(df, [cand], 4)
    assert cand.weights == pytest.approx(np.array(ref.weights), rel=1e-9)


def test_weights_do_not_depend_on_partitioning(spark):
    df = _data(spark)
    fits = [linear.Candidate("fit", "features", step=1.0, iterations=15) for _ in range(2)]
    linear.descend(df.coalesce(1), fits[:1], 4)
    linear.descend(df.repartition(7), fits[1:], 4)
    assert fits[0].steps_taken == fits[1].steps_taken
    assert fits[0].weights == pytest.approx(fits[1].weights, rel=1e-9)
