"""Hourly rental demand: validate, encode, fit least squares and trees, score.

The dictionary is fitted on all valid rows and joined to them.  Least squares
runs from one pass of sufficient statistics, or, for dictionaries of many
thousand values, by passes over sparse rows; trees use Spark ML's distributed
histogram training.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import strip_control
from ferrule.operators import linear, metrics, rental, trees
from ferrule.operators.common import broadcast_bounded
from ferrule.operators.sampling import approx_deciles, sample_file_rows
from ferrule.sources.csv_files import read_header_csv
from ferrule.sources.models import load_model, save_model, write_table
from ferrule.sources.tables import RENTAL_SCHEMA, read_table, table_path
from ferrule.workspace import new_run_dir, stored

LINEAR_STEP = 0.01
LINEAR_ITERATIONS = 100


def _records(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_header_csv(spark, path, RENTAL_SCHEMA)


def encoded(valid: DataFrame, dictionary: rental.Dictionary) -> DataFrame:
    """One-hot rows with the train / test flag, written once as fitting a tree reads them several times."""
    return stored(rental.with_split(rental.one_hot_vectors(valid, dictionary)), "one-hot-points")


def fit_linear(valid: DataFrame, dictionary: rental.Dictionary, *, wide: bool = False,
               iterations: int = LINEAR_ITERATIONS) -> tuple[np.ndarray, int]:
    """Weights of least squares on the training rows, and the steps taken.

    By default one pass gathers sums whose size is the square of the width;
    ``wide`` takes a pass for each step instead, over sparse rows, and needs
    memory for the weights only.  Both give the same weights.
    """
    train = rental.with_split(valid).where(F.col("in_train"))
    width = dictionary.width + len(rental.NUMERIC_COLUMNS)
    if not wide:
        return linear.squared_descent(rental.one_hot_vectors(train, dictionary), width, LINEAR_STEP, iterations)
    fit = linear.Candidate("demand", "features", "squared", LINEAR_STEP, iterations=iterations)
    linear.descend(rental.sparse_vectors(train, dictionary), [fit], width)
    return fit.weights, fit.steps_taken


def linear_predictions(valid: DataFrame, scorer: rental.LinearScorer) -> DataFrame:
    """Predictions of the held-out records; those with a category value unknown to the model are left out."""
    test = rental.with_split(valid).where(~F.col("in_train"))
    return scorer.predict(test).select("instant", "label", "prediction").where("prediction is not null")


def save_demand_model(folder: str, dictionary_table: DataFrame, weights, iterations: int) -> str:
    spark = dictionary_table.sparkSession
    return save_model(folder, {"dictionary": dictionary_table,
                               "weights": linear.weights_table(spark, weights, iterations)})


def load_demand_model(spark: SparkSession, folder: str) -> rental.LinearScorer:
    parts = load_model(spark, folder, ["dictionary", "weights"])
    return rental.LinearScorer.from_weights(rental.Dictionary.from_table(parts["dictionary"]), parts["weights"])


def tree_errors(train: DataFrame, test: DataFrame, depth: int = trees.DEFAULT_DEPTH,
                bins: int = trees.DEFAULT_BINS) -> DataFrame:
    model = trees.fit_tree(train, depth, bins)
    return metrics.regression_errors(trees.tree_predictions(model, test))


def run_demand_job(spark: SparkSession, csv_path: str, out_dir: str,
                   probe_records_path: str | None = None, with_trees: bool = True, wide: bool = False) -> dict[str, str]:
    """The whole demand job; returns the paths of the tables it wrote.

    ``wide`` is for category columns with many thousand values (see `fit_linear`).

    Writes ``preview`` (row count and first five rows), ``quarantine``,
    ``model/dictionary`` + ``model/weights``, ``predictions``, ``metrics``,
    ``tree_errors`` (ordinal and one-hot trees) and, with probes,
    ``probe_scores`` and ``probe_quarantine`` scored with the reloaded model.
    """
    out = out_dir.rstrip("/")
    records = _records(spark, csv_path)
    preview_table(records).write.parquet(f"{out}/preview")
    valid, quarantine = rental.split_valid_rows(records)
    quarantine.write.parquet(f"{out}/quarantine")
    valid = write_table(valid, f"{out}/valid")
    dictionary_table = rental.fit_dictionary(valid)
    dictionary = rental.Dictionary.from_table(dictionary_table)
    weights, taken = fit_linear(valid, dictionary, wide=wide)
    model_dir = save_demand_model(f"{out}/model", dictionary_table, weights, taken)
    scorer = load_demand_model(spark, model_dir)
    preds = write_table(linear_predictions(valid, scorer), f"{out}/predictions")
    n_train = rental.with_split(valid).where(F.col("in_train")).count()
    metrics.regression_errors(preds).select(F.lit(n_train).cast("bigint").alias("n_train"), "*") \
        .write.parquet(f"{out}/metrics")
    if with_trees:
        encoding_comparison(valid, dictionary).write.parquet(f"{out}/tree_errors")
    paths = {"metrics": f"{out}/metrics", "model": model_dir, "predictions": f"{out}/predictions",
             "tree_errors": f"{out}/tree_errors", "quarantine": f"{out}/quarantine", "preview": f"{out}/preview"}
    if probe_records_path:
        scored = rental.score_records(spark.read.parquet(probe_records_path), scorer)
        write_table(scored.select("record_id", "status", "label", "prediction"), f"{out}/probe_scores")
        scored.where(F.col("status") != "scored").select("record_id", "line", "status") \
            .write.parquet(f"{out}/probe_quarantine")
        paths["probe_scores"] = f"{out}/probe_scores"
    return paths


def preview_table(records: DataFrame, n: int = 5) -> DataFrame:
    """Row count and the first ``n`` records by instant read as an integer."""
    from pyspark.sql import Window
    total = records.count()
    first = (records.select("instant", "dteday", "hr", "cnt", F.col("instant").try_cast("bigint").alias("_k"))
             .orderBy(F.col("_k").asc_nulls_last(), "instant").limit(n))
    w = Window.orderBy(F.col("_k").asc_nulls_last(), "instant")
    return first.select(F.row_number().over(w).cast("int").alias("rank"), "instant", "dteday", "hr", "cnt",
                        F.lit(total).cast("bigint").alias("n_rows"))


def encoding_comparison(valid: DataFrame, dictionary: rental.Dictionary) -> DataFrame:
    """Tree errors on ordinal and one-hot encodings of the same records.

    Records with a category that is no number have no ordinal encoding and are
    left out of both.
    """
    numeric, _ = rental.split_ordinal(valid, also=rental.CATEGORY_COLUMNS + rental.NUMERIC_COLUMNS)
    rows = []
    for name, points in (("ordinal", rental.with_split(numeric)), ("one_hot", encoded(numeric, dictionary))):
        err = tree_errors(points.where(F.col("in_train")), points.where(~F.col("in_train")))
        rows.append(err.select(F.lit(name).alias("encoding"), "*"))
    return rows[0].unionByName(rows[1])


def monthly_backtest(records: DataFrame) -> DataFrame:
    """Errors on each calendar month of a model fitted on all months before it.

    Least squares needs only sums of products, so one pass gathers them by
    month and each model starts from the running total.  The dictionary covers
    all valid rows; a value first seen in the tested month has weight 0.
    """
    real = F.col("dteday").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("dteday").try_cast("date").isNotNull()
    months = records.withColumn("month", F.when(real, F.substring("dteday", 1, 7)))
    valid = stored(rental.split_valid_rows(months, also=("month",))[0], "rental-months")
    dictionary = rental.Dictionary.from_table(rental.fit_dictionary(valid))
    points = rental.one_hot_vectors(valid.where(F.col("month").isNotNull()), dictionary, also=("month",))
    sums = linear.gram_statistics(points, dictionary.width + len(rental.NUMERIC_COLUMNS), group="month")
    models, before = [], None
    for month in sorted(sums):
        if before:
            weights, _ = linear.squared_steps(*before, step=LINEAR_STEP, iterations=LINEAR_ITERATIONS)
            models.append((month, before[2], weights.tolist()))
        before = tuple(a + b for a, b in zip(before, sums[month])) if before else sums[month]
    table = records.sparkSession.createDataFrame(models, "month string, n_train bigint, weights array<double>")
    products = F.zip_with("features", "weights", lambda x, w: x * w)
    error = F.col("label") - F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return (points.join(broadcast_bounded(table, len(models)), "month").select("month", "n_train", error.alias("e"))
            .groupBy("month", "n_train")
            .agg(F.count("*").alias("n_test"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
                 F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias")))


# ---- one DataFrame per step, over a folder of input tables -----------------

def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rental.valid_rows(read_table(spark, folder, "rental_hours"))


def _fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, rental.Dictionary]:
    valid = stored(_valid(spark, folder), "rental-valid")
    return valid, rental.Dictionary.from_table(rental.fit_dictionary(valid))


def _fitted_linear(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Valid records and the folder of the demand model fitted on them."""
    valid, dictionary = _fitted(spark, folder)
    return valid, save_demand_model(f"{new_run_dir(spark, 'demand-model')}/model", dictionary.table,
                                    *fit_linear(valid, dictionary))


def rental_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records; the others are written to a quarantine table."""
    valid, quarantine = rental.split_valid_rows(read_table(spark, folder, "rental_hours"))
    stored(quarantine, "rental-quarantine")
    return valid


def rental_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview_table(read_table(spark, folder, "rental_hours"))


def rental_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary, read from the folder of the demand model that it was saved with."""
    return load_model(spark, _fitted_linear(spark, folder)[1], ["dictionary"])["dictionary"]


def rental_category_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return rental.offsets_table(rental.fit_dictionary(_valid(spark, folder)))


def rental_one_hot_vectors(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    return rental.one_hot_vectors(valid, dictionary)


def rental_ordinal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-number vectors; records with a category that is no number are written to a quarantine table."""
    good, bad = rental.split_ordinal(_valid(spark, folder))
    stored(bad, "ordinal-quarantine")
    return good


def rental_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return rental.with_split(_valid(spark, folder).select("instant").distinct())


def rental_linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted weights, saved in one model folder with the dictionary they belong to."""
    return load_model(spark, _fitted_linear(spark, folder)[1], ["weights"])["weights"]


def rental_linear_predictions(spark: SparkSession, folder: str) -> DataFrame:
    valid, model = _fitted_linear(spark, folder)
    return stored(linear_predictions(valid, load_demand_model(spark, model)), "demand-predictions")


def rental_residuals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of the demand model's hold-out residuals for each hour of day."""
    valid, model = _fitted_linear(spark, folder)
    text = strip_control(F.col("hr"))
    hour = F.when(text.rlike(r"\A0*(1?[0-9]|2[0-3])\z"), text.try_cast("int"))
    test = rental.with_split(valid).where(~F.col("in_train"))
    residual = F.col("label") - F.col("prediction")
    return load_demand_model(spark, model).predict(test).groupBy(hour.alias("hour")).agg(
        F.count("*").alias("n"), F.avg(residual).alias("mean_residual"), F.stddev_samp(residual).alias("std_residual"))


def rental_monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_backtest(read_table(spark, folder, "rental_hours"))


def rental_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    weights, taken = fit_linear(valid, dictionary)
    model_dir = save_demand_model(f"{new_run_dir(spark, 'demand-model')}/model", dictionary.table, weights, taken)
    fitted = rental.LinearScorer.from_weights(dictionary, linear.weights_table(spark, weights, taken))
    test = fitted.predict(rental.with_split(valid).where(~F.col("in_train"))).withColumnRenamed("prediction", "fitted")
    return load_demand_model(spark, model_dir).predict(test).select(
        "instant", "label", F.col("fitted").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def rental_record_scoring(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "demand-job")
    paths = run_demand_job(spark, table_path(folder, "rental_hours"), out, table_path(folder, "probe_records"),
                           with_trees=False)
    return spark.read.parquet(paths["probe_scores"])


def rental_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "demand-job")
    paths = run_demand_job(spark, table_path(folder, "rental_hours"), out, table_path(folder, "probe_records"))
    return spark.read.parquet(paths["metrics"]).select("n_train", "n_test", "mse", "rmse", "mae", "rmsle", "n_invalid")


def rental_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    points = encoded(valid, dictionary)
    model = trees.fit_tree(points.where(F.col("in_train")))
    return trees.tree_predictions(model, points.where(~F.col("in_train")))


def rental_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    points = encoded(valid, dictionary)
    n_train = points.where(F.col("in_train")).count()
    err = tree_errors(points.where(F.col("in_train")), points.where(~F.col("in_train")))
    return err.select(F.lit(n_train).cast("bigint").alias("n_train"), "*")


def rental_encoding_comparison(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    return encoding_comparison(valid, dictionary)


def rental_tree_sweep(spark: SparkSession, folder: str) -> DataFrame:
    valid, dictionary = _fitted(spark, folder)
    points = encoded(valid, dictionary)
    train, test = points.where(F.col("in_train")), points.where(~F.col("in_train"))
    parts = []
    for bins in trees.BINS_GRID:  # the deepest tree holds the others
        cut = stored(trees.predictions_by_depth(trees.fit_tree(train, max(trees.DEPTH_GRID), bins), test,
                                                trees.DEPTH_GRID), "tree-predictions")
        for i, depth in enumerate(trees.DEPTH_GRID):
            errors = metrics.regression_errors(cut.select("label", F.get("predictions", F.lit(i)).alias("prediction")))
            parts.append(errors.select(F.lit(depth).alias("max_depth"), F.lit(bins).alias("max_bins"), "*"))
    return reduce(DataFrame.unionByName, parts)


def rental_bootstrap_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sample_file_rows(read_table(spark, folder, "rental_hours"))


def rental_feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx_deciles(_valid(spark, folder), list(rental.NUMERIC_COLUMNS) + ["label"])
