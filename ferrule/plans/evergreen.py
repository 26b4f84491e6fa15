"""Evergreen page classification: validate, parse, scale, fit, score, sweep.

The page dump is small per row (22 statistics) but the fits are iterative,
so the plans share work: the training rows are persisted once per loop, all
candidate fits advance together (one aggregate per step for all of them),
the iteration sweep is read off one trajectory, and the hold-out metrics of
all runs come from one pass over the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.holdout import holdout_hash, in_train
from ferrule.functions.vectors import dot_sql, sigmoid_sql
from ferrule.operators import linear, metrics, pages
from ferrule.operators.common import spread
from ferrule.operators.sampling import line_preview
from ferrule.sources.lines import read_lines
from ferrule.sources.models import load_model, save_model, write_table
from ferrule.sources.tables import read_table, table_path
from ferrule.workspace import new_run_dir, stored

ITERATION_GRID = (10, 50, 100, 200, 500, 800, 1000)
STEP_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 20.0)
SVM_REG = 0.01
N_FOLDS = 5


def _page_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "page_lines"))


def page_points(lines: DataFrame) -> DataFrame:
    """Labeled points of the kept lines with the train / test flag."""
    points = pages.labeled_points(pages.validate_page_lines(lines))
    return points.withColumn("in_train", in_train(F.col("line_no")))


def scaled_points(points: DataFrame, scaler: DataFrame) -> DataFrame:
    means, stds = pages.scaler_arrays(scaler)
    return pages.scale_features(points, means, stds)


def fit_single(points: DataFrame, loss: str = "logistic", features: str = "features", step: float = 1.0,
               iterations: int = 100, reg: float = 0.0) -> tuple[np.ndarray, int]:
    cand = linear.Candidate("fit", features, loss=loss, step=step, reg=reg, iterations=iterations)
    linear.descend(points.where(F.col("in_train")), [cand], pages.N_FEATURES)
    return cand.weights, cand.steps_taken


@dataclass
class Run:
    name: str
    features: str
    max_iterations: int
    step: float
    weights: np.ndarray | None = None
    steps_taken: int = 0


def fit_runs(points: DataFrame, runs: list[Run], loss: str = "logistic", reg: float = 0.0) -> list[Run]:
    """Fit every run, sharing passes.

    Runs with the same features and step follow one trajectory; each takes
    its weights at its own iteration count (or the early stop).
    """
    groups: dict[tuple[str, float], list[Run]] = {}
    for r in runs:
        groups.setdefault((r.features, r.step), []).append(r)
    cands = []
    for (feat, step), members in groups.items():
        top = max(m.max_iterations for m in members)
        cands.append((members, linear.Candidate(f"{feat}-{step}", feat, loss=loss, step=step, reg=reg,
                                                iterations=top,
                                                snapshots=tuple(sorted({m.max_iterations for m in members})))))
    linear.descend(points.where(F.col("in_train")), [c for _, c in cands], pages.N_FEATURES)
    for members, cand in cands:
        for m in members:
            w, taken = cand.recorded[m.max_iterations]
            m.weights, m.steps_taken = w, taken
    return runs


def hard_prediction(features: str, weights: np.ndarray):
    return F.expr(f"CASE WHEN {dot_sql(features, weights.tolist())} > 0D THEN 1D ELSE 0D END")


def run_metrics(points: DataFrame, runs: list[Run]) -> DataFrame:
    """Hold-out accuracy, PR and ROC area of every run in one pass."""
    test = points.where(~F.col("in_train"))
    return metrics.hard_binary_metrics_many(test, [(r.name, hard_prediction(r.features, r.weights)) for r in runs])


def cross_validate_steps(points: DataFrame, scaler: DataFrame, model_dir: str) -> DataFrame:
    """Choose the gradient step by cross-validation on the training rows, then save and test that model.

    The fits of all steps and folds, and those on all training rows, advance in
    the same passes.  The smallest step whose mean ROC area is within 1e-9 of
    the highest is chosen; only its model is saved and scored on the test rows.
    """
    spark = points.sparkSession
    points = points.withColumn("fold", (holdout_hash(F.col("line_no")) % N_FOLDS).cast("int"))
    train = points.where(F.col("in_train"))
    fits = {(step, fold): linear.Candidate(f"{step}-{fold}", "scaled", step=step, left_out=fold)
            for step in STEP_GRID for fold in (*range(N_FOLDS), None)}
    linear.descend(train, list(fits.values()), pages.N_FEATURES)

    figures = {step: [] for step in STEP_GRID}
    for fold in range(N_FOLDS):
        runs = [(repr(step), hard_prediction("scaled", fits[step, fold].weights)) for step in STEP_GRID]
        for m in metrics.hard_binary_metrics_many(train.where(F.col("fold") == fold), runs).collect():
            if m["n_test"]:
                figures[float(m["run"])].append((m["accuracy"], m["area_under_roc"]))
    means = {step: tuple(np.mean(f, axis=0).tolist()) if f else (None, None) for step, f in figures.items()}
    highest = max(area or 0.0 for _, area in means.values())
    chosen = min(step for step, (_, area) in means.items() if (area or 0.0) >= highest - 1e-9)

    best = fits[chosen, None]
    save_model(model_dir, {"weights": linear.weights_table(spark, best.weights, best.steps_taken), "scaler": scaler})
    test = run_metrics(points, [Run("chosen", "scaled", 100, chosen, best.weights)]).first()
    rows = [(step, *means[step], step == chosen, *((test["accuracy"], test["area_under_roc"]) if step == chosen
                                                   else (None, None))) for step in STEP_GRID]
    return spark.createDataFrame(rows, "step double, cv_accuracy double, cv_area_under_roc double, chosen boolean, "
                                       "test_accuracy double, test_area_under_roc double")


def standard_runs() -> list[Run]:
    """The 15 runs of the page job: raw, scaled, iteration and step sweeps."""
    runs = [Run("raw", "features", 100, 1.0), Run("scaled", "scaled", 100, 1.0)]
    runs += [Run(f"iterations_{n}", "scaled", n, 1.0) for n in ITERATION_GRID]
    runs += [Run(f"step_{s}", "scaled", 100, s) for s in STEP_GRID]
    return runs


def _stored_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled points written once to the work folder (fits read them many times)."""
    return write_table(page_points(_page_lines(spark, folder)),
                       f"{new_run_dir(spark, 'page-points')}/points")


def _points_and_scaler(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    points = _stored_points(spark, folder)
    scaler = stored(pages.fit_scaler(points), "page-scaler")
    return scaled_points(points, scaler), scaler


def run_evergreen_job(spark: SparkSession, lines_path: str, out_dir: str) -> dict[str, str]:
    """The whole page job: quarantine, scaler, 15 runs, one metrics row per run."""
    out = out_dir.rstrip("/")
    lines = spread(read_lines(spark, lines_path))
    validated = write_table(pages.validate_page_lines(lines), f"{out}/validated")
    pages.page_quarantine(validated).write.parquet(f"{out}/quarantine")
    points = pages.labeled_points(validated).withColumn("in_train", in_train(F.col("line_no")))
    scaler = write_table(pages.fit_scaler(points), f"{out}/scaler")
    points = write_table(scaled_points(points, scaler), f"{out}/points")
    runs = fit_runs(points, standard_runs())
    settings = spark.createDataFrame([(r.name, r.features.replace("features", "raw"), r.max_iterations, r.step)
                                      for r in runs], "run string, features string, max_iterations int, step double")
    table = (settings.join(F.broadcast(run_metrics(points, runs)), "run", "left")
             .select("run", "features", "max_iterations", "step", "accuracy", "area_under_pr", "area_under_roc"))
    table.write.parquet(f"{out}/runs")
    weights = spark.createDataFrame([(r.name, j, float(w), r.steps_taken) for r in runs for j, w in enumerate(r.weights)],
                                    "run string, j int, weight double, iterations int")
    weights.write.parquet(f"{out}/weights")
    return {"runs": f"{out}/runs", "weights": f"{out}/weights", "scaler": f"{out}/scaler",
            "quarantine": f"{out}/quarantine"}


def run_linear_page_job(spark: SparkSession, lines_path: str, out_dir: str, loss: str = "logistic") -> dict[str, str]:
    """Single-model page job (logistic or hinge loss) on raw features."""
    out = out_dir.rstrip("/")
    lines = spread(read_lines(spark, lines_path))
    validated = write_table(pages.validate_page_lines(lines), f"{out}/validated")
    pages.page_quarantine(validated).write.parquet(f"{out}/quarantine")
    points = write_table(pages.labeled_points(validated).withColumn("in_train", in_train(F.col("line_no"))),
                         f"{out}/points")
    reg = SVM_REG if loss == "hinge" else 0.0
    w, taken = fit_single(points, loss=loss, reg=reg)
    linear.weights_table(spark, w, taken).write.parquet(f"{out}/weights")
    n_train = points.where(F.col("in_train")).count()
    test = linear.binary_predictions(points.where(~F.col("in_train")), w)
    m = metrics.hard_binary_metrics(test).select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
                                                 "accuracy", "area_under_pr", "area_under_roc")
    m.write.parquet(f"{out}/metrics")
    return {"metrics": f"{out}/metrics", "weights": f"{out}/weights", "quarantine": f"{out}/quarantine"}


# ---- one DataFrame per step, over a folder of input tables -----------------

def page_preview(spark: SparkSession, folder: str) -> DataFrame:
    return line_preview(read_table(spark, folder, "page_lines"), 10)


def page_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    return pages.validate_page_lines(_page_lines(spark, folder)).select("line_no", "n_fields", "status")


def page_fields(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_fields(pages.validate_page_lines(_page_lines(spark, folder)))


def page_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the valid lines; rejected lines are written to a quarantine table."""
    validated = stored(pages.validate_page_lines(_page_lines(spark, folder)), "page-validation")
    stored(pages.page_quarantine(validated), "page-quarantine")
    return pages.labeled_points(validated)


def page_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pages.feature_stats(page_labeled_points(spark, folder))


def page_scaler_model(spark: SparkSession, folder: str) -> DataFrame:
    return stored(pages.fit_scaler(page_labeled_points(spark, folder)), "page-scaler")


def page_scaled_points(spark: SparkSession, folder: str) -> DataFrame:
    points, _ = _points_and_scaler(spark, folder)
    return points.select("line_no", "label", "scaled")


def page_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return page_points(_page_lines(spark, folder)).select("line_no", "in_train")


def page_logistic_weights(spark: SparkSession, folder: str) -> DataFrame:
    w, taken = fit_single(_stored_points(spark, folder))
    return stored(linear.weights_table(spark, w, taken), "page-weights")


def page_svm_weights(spark: SparkSession, folder: str) -> DataFrame:
    w, taken = fit_single(_stored_points(spark, folder), loss="hinge", reg=SVM_REG)
    return linear.weights_table(spark, w, taken)


def page_binary_predictions(spark: SparkSession, folder: str) -> DataFrame:
    points = _stored_points(spark, folder)
    w, _ = fit_single(points)
    return linear.binary_predictions(points.where(~F.col("in_train")), w).select(
        "line_no", "label", "margin", "prediction")


def evergreen_score_areas_approx(spark: SparkSession, folder: str) -> DataFrame:
    points = _stored_points(spark, folder)
    w, _ = fit_single(points)
    test = points.where(~F.col("in_train")).select(
        "label", F.expr(sigmoid_sql(dot_sql("features", w.tolist()))).alias("score"))
    return metrics.score_areas(test)


def _linear_job(spark: SparkSession, folder: str, loss: str) -> DataFrame:
    out = new_run_dir(spark, f"page-{loss}-job")
    paths = run_linear_page_job(spark, table_path(folder, "page_lines"), out, loss)
    return spark.read.parquet(paths["metrics"])


def evergreen_logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    return _linear_job(spark, folder, "logistic")


def evergreen_svm_job(spark: SparkSession, folder: str) -> DataFrame:
    return _linear_job(spark, folder, "hinge")


def evergreen_scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    points, _ = _points_and_scaler(spark, folder)
    runs = fit_runs(points, [Run("raw", "features", 100, 1.0), Run("scaled", "scaled", 100, 1.0)])
    n_train = points.where(F.col("in_train")).count()
    return stored(run_metrics(points, runs).select(
        F.col("run").alias("features"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy",
        "area_under_pr", "area_under_roc"), "scaling-comparison")


def evergreen_iteration_sweep(spark: SparkSession, folder: str) -> DataFrame:
    points, _ = _points_and_scaler(spark, folder)
    runs = fit_runs(points, [Run(str(n), "scaled", n, 1.0) for n in ITERATION_GRID])
    return stored(run_metrics(points, runs).select(
        F.col("run").cast("int").alias("iterations"), "area_under_pr", "area_under_roc"), "iteration-sweep")


def evergreen_step_sweep(spark: SparkSession, folder: str) -> DataFrame:
    points, _ = _points_and_scaler(spark, folder)
    runs = fit_runs(points, [Run(repr(s), "scaled", 100, s) for s in STEP_GRID])
    return stored(run_metrics(points, runs).select(
        F.col("run").cast("double").alias("step"), "area_under_pr", "area_under_roc"), "step-sweep")


def evergreen_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    points, scaler = _points_and_scaler(spark, folder)
    return cross_validate_steps(stored(points, "scaled-points"), scaler, f"{new_run_dir(spark, 'page-model')}/model")


def evergreen_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "page-job")
    paths = run_evergreen_job(spark, table_path(folder, "page_lines"), out)
    return spark.read.parquet(paths["runs"])


def page_host_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the logistic page model for each page host."""
    validated = stored(pages.validate_page_lines(_page_lines(spark, folder)), "page-validation")
    points = pages.labeled_points(validated).withColumn("in_train", in_train(F.col("line_no")))
    w, _ = fit_single(stored(points, "page-points"))
    url = F.get(F.col("fields"), 0)
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(fields[0], instr(fields[0], '://') + 3)")).otherwise(url)
    hosts = pages.page_fields(validated).select(
        "line_no", F.lower(F.regexp_extract(after, r"\A[^/:?#]*", 0)).alias("host"))
    scored = linear.binary_predictions(points.where(~F.col("in_train")), w).join(hosts, "line_no")
    match = F.count(F.when(F.col("prediction") == F.col("label"), 1))
    return scored.groupBy("host").agg(F.count("*").alias("n"), match.alias("n_match"),
                                      (match / F.count("*")).alias("accuracy"))


def page_record_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score raw page lines, labeled or not, with the saved scaled model; unreadable lines are quarantined."""
    points, scaler = _points_and_scaler(spark, folder)
    w, taken = fit_single(points, features="scaled")
    model = save_model(f"{new_run_dir(spark, 'page-model')}/model",
                       {"weights": linear.weights_table(spark, w, taken), "scaler": scaler})
    parts = load_model(spark, model, ["weights", "scaler"])
    weights, _ = linear.weights_from_table(parts["weights"])
    scored = pages.score_lines(_page_lines(spark, folder), weights.tolist(), *pages.scaler_arrays(parts["scaler"]))
    scored = stored(scored, "page-scores")
    stored(scored.where("status != 'scored'").select("line_no", "status"), "page-score-quarantine")
    return scored
