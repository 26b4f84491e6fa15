"""How much hold-out figures gain when preprocessing has seen the test rows.

Each job is fitted twice on the same split: with its preprocessing (IDF, page
scaler, category dictionary) taken from all rows, as the jobs do, and from
training rows only.  Headlines are also split by story, since near-identical
headlines of one story otherwise stand on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import linear, metrics, pages, rental
from ferrule.operators.common import spread
from ferrule.plans import evergreen, headlines
from ferrule.plans import rental as demand
from ferrule.sources.tables import read_table
from ferrule.workspace import stored

REPORT_SCHEMA = ("job string, fit_on string, metric string, n_train bigint, n_test bigint, n_unseen bigint, "
                 "value double")


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("in_train"))


def headline_figures(lines: DataFrame) -> list[tuple]:
    """Accuracy with the IDF of all lines, of training lines, and of training stories."""
    rows = stored(headlines.headline_rows(lines), "headline-rows")
    sides = headlines.story_split(lines).select("line_no", "in_train")
    by_story = stored(rows.drop("in_train").join(sides, "line_no"), "story-rows")
    figures = []
    for fit_on, data, seen in (("all", rows, rows), ("train", rows, _train(rows)),
                               ("train_story", by_story, _train(by_story))):
        fitted = headlines.fit_headline_model(data, idf_rows=seen)
        m = headlines.job_metrics(fitted, headlines.holdout_predictions(data, fitted)).first()
        figures.append(("news", fit_on, "accuracy", m["n_train"], m["n_test"], 0, m["accuracy"]))
    return figures


def page_figures(lines: DataFrame) -> list[tuple]:
    """Accuracy of the logistic model with the scaler of all pages and of training pages."""
    points = stored(evergreen.page_points(lines), "page-points")
    n_train = _train(points).count()
    scalers = {"all": pages.fit_scaler(points), "train": pages.fit_scaler(_train(points))}
    for fit_on, scaler in scalers.items():
        points = pages.scale_features(points, *pages.scaler_arrays(scaler), out_col=f"scaled_{fit_on}")
    runs = evergreen.fit_runs(points, [evergreen.Run(f, f"scaled_{f}", 100, 1.0) for f in scalers])
    return [("pages", m["run"], "accuracy", n_train, m["n_test"], 0, m["accuracy"])
            for m in evergreen.run_metrics(points, runs).collect()]


def demand_figures(records: DataFrame) -> list[tuple]:
    """RMSE with the dictionary of all records and of training records.

    Test records with a category value that the dictionary lacks can't be
    encoded; they are counted apart.
    """
    valid = stored(rental.with_split(rental.valid_rows(records)), "rental-valid")
    n_train = _train(valid).count()
    n_test = valid.count() - n_train
    figures = []
    for fit_on, seen in (("all", valid), ("train", _train(valid))):
        dictionary = rental.Dictionary.from_table(rental.fit_dictionary(seen))
        weights = linear.weights_table(valid.sparkSession, *demand.fit_linear(valid, dictionary))
        predictions = demand.linear_predictions(valid, rental.LinearScorer.from_weights(dictionary, weights))
        m = metrics.regression_errors(predictions).first()
        figures.append(("rental", fit_on, "rmse", n_train, m["n_test"], n_test - m["n_test"], m["rmse"]))
    return figures


def evaluation_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each job and way of fitting, with its hold-out figure."""
    rows = (headline_figures(spread(read_table(spark, folder, "news_lines")))
            + page_figures(spread(read_table(spark, folder, "page_lines")))
            + demand_figures(read_table(spark, folder, "rental_hours")))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
