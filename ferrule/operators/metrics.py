"""Evaluation aggregates over ``(label, prediction)`` rows.

Each metric is one aggregate (a single pass, one partial row per
partition); curve areas over many distinct scores are summed partition by
partition, so that no task sees all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.workspace import work_root


def _safe_div(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def _binary_formulas(n, tp, fp, fn, tn, correct):
    pos = tp + fn
    neg = fp + tn
    tpr = F.when(pos == 0, 0.0).otherwise(tp / pos)
    tnr = F.when(neg == 0, 0.0).otherwise(tn / neg)
    roc = (F.when(n == 0, F.lit(None).cast("double"))
           .when(pos == 0, F.lit(0.0))
           .when(neg == 0, F.lit(1.0))
           .otherwise((tpr + tnr) / 2.0))
    precision = F.when(tp + fp == 0, F.lit(1.0)).otherwise(tp / (tp + fp))
    b = pos / n
    pr = F.when(n == 0, F.lit(None).cast("double")).otherwise(
        tpr * (1.0 + precision) / 2.0 + (1.0 - tpr) * (precision + b) / 2.0)
    return _safe_div(correct, n).alias("accuracy"), pr.alias("area_under_pr"), roc.alias("area_under_roc")


def hard_binary_metrics(pairs: DataFrame, label_col: str = "label",
                        prediction_col: str = "prediction") -> DataFrame:
    """Accuracy, PR area and ROC area of hard 0/1 predictions, one row.

    With hard predictions the ROC curve has one inner point, so its area is
    ``(TPR + TNR) / 2``; the PR curve starts at (recall 0, precision 1), goes
    through (R, P) and ends at (1, b), so its area is
    ``R (1 + P) / 2 + (1 - R)(P + b) / 2`` with ``P = 1`` when nothing is
    predicted positive.  No positives gives ROC 0.0, no negatives 1.0;
    everything is null without rows.
    """
    return hard_binary_metrics_many(pairs, [("all", F.col(prediction_col))], label_col).drop("run")


def hard_binary_metrics_many(rows: DataFrame, runs: list[tuple[str, object]],
                             label_col: str = "label") -> DataFrame:
    """``hard_binary_metrics`` for several prediction columns in one pass.

    ``runs`` pairs a run name with its 0/1 prediction expression; the result
    has one row per run: ``run, n_test, accuracy, area_under_pr, area_under_roc``.
    """
    y = F.col(label_col) > 0.5
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, pred) in enumerate(runs):
        p = pred > 0.5
        aggs += [F.count(F.when(y & p, 1)).alias(f"tp{i}"), F.count(F.when(~y & p, 1)).alias(f"fp{i}"),
                 F.count(F.when(y & ~p, 1)).alias(f"fn{i}"), F.count(F.when(~y & ~p, 1)).alias(f"tn{i}"),
                 F.count(F.when(F.col(label_col) == pred, 1)).alias(f"ok{i}")]
    counts = rows.agg(*aggs)
    per_run = F.array(*[F.struct(F.lit(name).alias("run"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                                 F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"),
                                 F.col(f"ok{i}").alias("ok"))
                        for i, (name, _) in enumerate(runs)])
    long = counts.select("n", F.explode(per_run).alias("r")).select("n", "r.*")
    d = {c: F.col(c).cast("double") for c in ("n", "tp", "fp", "fn", "tn", "ok")}
    return long.select("run", F.col("n").cast("bigint").alias("n_test"),
                       *_binary_formulas(d["n"], d["tp"], d["fp"], d["fn"], d["tn"], d["ok"]))


def regression_errors(pairs: DataFrame, label_col: str = "label",
                      prediction_col: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, RMSLE and ``n_invalid`` in one aggregate.

    RMSLE is NaN when a prediction is below -1 and +infinity when none is
    below but one equals -1 (``ln(1 + p)`` is undefined there); ``n_invalid``
    counts predictions at or below -1.  Averages are null without rows.
    """
    y = F.col(label_col)
    p = F.col(prediction_col)
    e = y - p
    log_err = F.pow(F.log(F.lit(1.0) + y) - F.log(F.lit(1.0) + p), 2)
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(p > -1.0, log_err)).alias("msle"),
        F.count(F.when(p < -1.0, 1)).alias("below"),
        F.count(F.when(p == -1.0, 1)).alias("at"),
    )
    rmsle = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
             .when(F.col("below") > 0, F.lit(float("nan")))
             .when(F.col("at") > 0, F.lit(float("inf")))
             .otherwise(F.sqrt("msle")))
    return agg.select(
        F.col("n").cast("bigint").alias("n_test"),
        "mse", F.sqrt("mse").alias("rmse"), "mae",
        rmsle.alias("rmsle"),
        (F.col("below") + F.col("at")).cast("bigint").alias("n_invalid"),
    )


def class_code_errors(pairs: DataFrame, label_col: str = "label",
                      prediction_col: str = "prediction") -> DataFrame:
    """Rows, matches of half-up rounded codes, accuracy, MSE and RMSE of class codes."""
    y = F.col(label_col)
    p = F.col(prediction_col)
    match = F.floor(y + 0.5) == F.floor(p + 0.5)
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(match, 1)).alias("n_match"),
                    F.avg(F.pow(y - p, 2)).alias("mse"))
    return agg.select(F.col("n").cast("bigint").alias("n_test"),
                      F.col("n_match").cast("bigint").alias("n_match"),
                      _safe_div(F.col("n_match").cast("double"), F.col("n").cast("double")).alias("accuracy"),
                      "mse", F.sqrt("mse").alias("rmse"))


def match_counts(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per true label: rows, rows predicted right, accuracy."""
    return (pairs.groupBy(label_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col(label_col) == F.col(prediction_col), 1)).alias("n_match"))
            .select(F.col(label_col).alias("label"), F.col("n").cast("bigint").alias("n"),
                    F.col("n_match").cast("bigint").alias("n_match"),
                    (F.col("n_match") / F.col("n")).alias("accuracy")))


def roc_area_from_counts(points: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Trapezoid ROC area per group from ``(group, score point, pos, neg)``.

    Points are visited from the highest score down; the curve runs from
    (0, 0) through the cumulative rates to (1, 1).  No positives gives 0.0
    and no negatives 1.0.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    cum = (points.withColumn("ctp", F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("cfp", F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("P", F.sum("pos").over(Window.partitionBy(*group_cols)))
                 .withColumn("N", F.sum("neg").over(Window.partitionBy(*group_cols))))
    tpr = F.when(F.col("P") == 0, 0.0).otherwise(F.col("ctp") / F.col("P"))
    fpr = F.when(F.col("N") == 0, 0.0).otherwise(F.col("cfp") / F.col("N"))
    cum = cum.withColumn("tpr", tpr).withColumn("fpr", fpr)
    cum = (cum.withColumn("ptpr", F.coalesce(F.lag("tpr").over(w), F.lit(0.0)))
              .withColumn("pfpr", F.coalesce(F.lag("fpr").over(w), F.lit(0.0))))
    seg = (F.col("fpr") - F.col("pfpr")) * (F.col("tpr") + F.col("ptpr")) / 2.0
    agg = cum.groupBy(*group_cols).agg(F.sum(seg).alias("inner"), F.max("tpr").alias("last_tpr"),
                                       F.max("fpr").alias("last_fpr"), F.first("P").alias("P"),
                                       F.first("N").alias("N"))
    closing = (F.lit(1.0) - F.col("last_fpr")) * (F.lit(1.0) + F.col("last_tpr")) / 2.0
    area = (F.when(F.col("P") == 0, F.lit(0.0)).when(F.col("N") == 0, F.lit(1.0))
            .otherwise(F.col("inner") + closing))
    return agg.select(*group_cols, area.alias("area_under_roc"))


def pr_area_from_counts(points: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Trapezoid PR area per group, starting at (recall 0, precision 1)."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    cum = (points.withColumn("ctp", F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("cfp", F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("P", F.sum("pos").over(Window.partitionBy(*group_cols))))
    recall = F.when(F.col("P") == 0, 0.0).otherwise(F.col("ctp") / F.col("P"))
    precision = F.when(F.col("ctp") + F.col("cfp") == 0, 1.0).otherwise(F.col("ctp") / (F.col("ctp") + F.col("cfp")))
    cum = cum.withColumn("rec", recall).withColumn("prec", precision)
    cum = (cum.withColumn("prec0", F.coalesce(F.lag("prec").over(w), F.lit(1.0)))
              .withColumn("rec0", F.coalesce(F.lag("rec").over(w), F.lit(0.0))))
    seg = (F.col("rec") - F.col("rec0")) * (F.col("prec") + F.col("prec0")) / 2.0
    return cum.groupBy(*group_cols).agg(F.sum(seg).alias("area_under_pr"))


def legacy_auc(pairs: DataFrame, group_cols: list[str], label_col: str = "label",
               prediction_col: str = "prediction") -> DataFrame:
    """ROC area with the true class code as score and ``prediction > 0.5`` as positive.

    This is what a binary ROC evaluator returns when handed
    ``(label, prediction)`` pairs of a multi-class model.  The class codes
    are few, so the per-group point tables are tiny.
    """
    positive = F.col(prediction_col) > 0.5
    points = (pairs.groupBy(*group_cols, F.col(label_col).alias("score"))
              .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg")))
    return roc_area_from_counts(points, group_cols, "score")


def score_areas(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """``n_test`` and the ROC and PR areas of continuous scores, over every distinct score.

    Rows are counted per score and the scores range-partitioned.  Each
    partition sums its own counts and starts from the total of those above it,
    so no task sorts all scores and only one row per partition is gathered.
    """
    positive = F.col(label_col) > 0.5
    work_root(scored.sparkSession)
    points = (scored.groupBy(F.col(score_col).alias("score"))
              .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg"))
              .repartitionByRange(F.col("score").desc()).withColumn("part", F.spark_partition_id()).checkpoint())
    parts = sorted(points.groupBy("part").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).collect())
    p, n = sum(r["pos"] for r in parts), sum(r["neg"] for r in parts)
    above, seen = [], (0, 0)
    for r in parts:
        above.append((r["part"], *seen))
        seen = (seen[0] + r["pos"], seen[1] + r["neg"])
    offsets = scored.sparkSession.createDataFrame(above, "part int, pos_above long, neg_above long")
    w = Window.partitionBy("part").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp, fp = F.sum("pos").over(w) + F.col("pos_above"), F.sum("neg").over(w) + F.col("neg_above")
    curve = points.join(F.broadcast(offsets), "part").select("pos", "neg", tp.alias("tp"), fp.alias("fp"))
    before = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    precision = F.when(before[0] + before[1] == 0, 1.0).otherwise(before[0] / F.greatest(before[0] + before[1], F.lit(1)))
    roc = F.sum(F.col("neg") * (F.col("tp") + before[0])) / (2.0 * max(p * n, 1))
    pr = F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")) + precision)) / (2.0 * max(p, 1))
    return curve.agg(F.lit(p + n).cast("bigint").alias("n_test"),
                     (F.lit(0.0) if not p else F.lit(1.0) if not n else roc).alias("area_under_roc"),
                     (F.lit(0.0) if not p else pr).alias("area_under_pr"))
