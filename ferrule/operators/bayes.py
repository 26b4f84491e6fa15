"""Multinomial Naive Bayes on hashed TF-IDF values, as DataFrame jobs.

Fitting needs two small aggregates of the training rows: per class and
bucket the sum of values ``S_cj`` (partially aggregated map-side, so each
partition ships at most classes x buckets rows) and per class the row count
``n_c``.  With smoothing ``lam``, ``C`` classes, ``N`` rows and ``D`` buckets:

    log_prior_c        = ln((n_c + lam) / (N + C lam))
    log_likelihood_cj  = ln((S_cj + lam) / (sum_j S_cj + D lam))

Scoring sums inside each row, which holds all its buckets: the tasks get a
matrix of ``D`` rows with the IDF weight times every class's log likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.operators.common import broadcast_bounded
from ferrule.operators.news import NUM_BUCKETS
from ferrule.workspace import work_root

DEFAULT_SMOOTHING = 1.0
SMOOTHING_GRID = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)


@dataclass
class ClassStats:
    """Per-class training counts, plus the per-(class, bucket) sums table."""
    labels: list[float]
    n_rows: dict[float, int]
    totals: dict[float, float]
    sums: DataFrame  # (label, bucket, s)
    num_buckets: int = NUM_BUCKETS
    n_total: int = field(init=False)

    def __post_init__(self):
        self.n_total = sum(self.n_rows.values())


def class_stats(train_rows: DataFrame, train_values: DataFrame,
                num_buckets: int = NUM_BUCKETS) -> ClassStats:
    """Aggregate the training rows once; every smoothing value reuses this.

    ``train_rows`` has one row per training row with ``label``;
    ``train_values`` is ``(label, bucket, value)`` for those rows.
    """
    work_root(train_rows.sparkSession)
    sums = (train_values.groupBy("label", "bucket").agg(F.sum("value").alias("s"))).checkpoint()
    counts = {r["label"]: r["n"] for r in
              train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r["label"]: r["t"] for r in
              sums.groupBy("label").agg(F.sum("s").alias("t")).collect()}
    labels = sorted(counts)
    return ClassStats(labels=labels, n_rows=counts,
                      totals={c: float(totals.get(c) or 0.0) for c in labels},
                      sums=sums, num_buckets=num_buckets)


def log_priors(stats: ClassStats, lam: float) -> dict[float, float]:
    c = len(stats.labels)
    return {lab: math.log((stats.n_rows[lab] + lam) / (stats.n_total + c * lam)) for lab in stats.labels}


def _col_name(label: float, lam_index: int | None = None) -> str:
    tag = str(label).replace("-", "m").replace(".", "_")
    return f"ll_{tag}" if lam_index is None else f"ll_{lam_index}_{tag}"


def likelihood_table(stats: ClassStats, lams: list[float]) -> DataFrame:
    """One row per bucket 0..D-1: ``ll_<lam>_<class>`` for every pair.

    Buckets never seen in a class have ``S_cj = 0`` and still get a value.
    """
    spark = stats.sums.sparkSession
    d = stats.num_buckets
    wide = (stats.sums.groupBy("bucket").pivot("label", stats.labels).agg(F.first("s")))
    base = spark.range(d).select(F.col("id").cast("int").alias("bucket"))
    joined = base.join(broadcast_bounded(wide, d), "bucket", "left")
    cols = [F.col("bucket")]
    for li, lam in enumerate(lams):
        for lab in stats.labels:
            s = F.coalesce(F.col(f"`{lab}`"), F.lit(0.0))
            denom = stats.totals[lab] + d * lam
            cols.append(F.log((s + F.lit(lam)) / F.lit(denom)).alias(_col_name(lab, li)))
    return joined.select(*cols)


def model_table(stats: ClassStats, lam: float = DEFAULT_SMOOTHING) -> DataFrame:
    """The fitted model as ``(label, bucket, log_prior, log_likelihood)``."""
    priors = log_priors(stats, lam)
    wide = likelihood_table(stats, [lam])
    stacked = F.stack(
        F.lit(len(stats.labels)),
        *[x for lab in stats.labels for x in (F.lit(lab), F.lit(priors[lab]), F.col(_col_name(lab, 0)))]
    ).alias("label", "log_prior", "log_likelihood")
    return wide.select("bucket", stacked).select("label", "bucket", "log_prior", "log_likelihood")


@dataclass
class BayesModel:
    """A fitted model in scoring form: classes, priors, likelihood table."""
    labels: list[float]
    priors: dict[float, float]
    likelihoods: DataFrame  # (bucket, ll_0_<class>...)
    num_buckets: int = NUM_BUCKETS

    @classmethod
    def from_stats(cls, stats: ClassStats, lam: float = DEFAULT_SMOOTHING) -> "BayesModel":
        return cls(stats.labels, log_priors(stats, lam), likelihood_table(stats, [lam]), stats.num_buckets)

    @classmethod
    def from_table(cls, model: DataFrame, num_buckets: int = NUM_BUCKETS) -> "BayesModel":
        """Rebuild the scoring form from a ``(label, bucket, log_prior, log_likelihood)`` table."""
        priors = {r["label"]: r["p"] for r in
                  model.groupBy("label").agg(F.first("log_prior").alias("p")).collect()}
        labels = sorted(priors)
        wide = (model.groupBy("bucket").pivot("label", labels).agg(F.first("log_likelihood")))
        wide = wide.select("bucket", *[F.col(f"`{lab}`").alias(_col_name(lab, 0)) for lab in labels])
        return cls(labels, priors, wide, num_buckets)


def _per_row_sums(rows: DataFrame, idf: DataFrame, likelihoods: DataFrame, sum_cols: list[str],
                  keep: tuple[str, ...], num_buckets: int) -> DataFrame:
    """``sum_j value_j * ll_j`` per row for every likelihood column.

    All buckets of a row sit in its ``terms``, so the sums need no shuffle: the
    model, a matrix of ``num_buckets`` rows, goes to the tasks.  Rows without
    tokens get 0.
    """
    model = np.zeros((num_buckets, len(sum_cols)))
    for r in idf.select("bucket", "idf").join(likelihoods, "bucket").collect():
        model[r["bucket"]] = [r["idf"] * r[c] for c in sum_cols]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def sums(buckets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([np.zeros(len(sum_cols)) if b is None else np.asarray(c, dtype=float) @ model[np.asarray(b, dtype=int)]
                          for b, c in zip(buckets, counts)], dtype=object)

    scored = rows.select(*keep, sums(F.col("terms.bucket"), F.col("terms.count")).alias("_sums"))
    return scored.select(*keep, *[F.col("_sums")[i].alias(c) for i, c in enumerate(sum_cols)])


def best_label(score_cols: list, labels: list[float]):
    """The label with the largest score; the lowest label on an exact tie."""
    best = F.array_max(F.array(*[F.struct(s.alias("score"), F.lit(-lab).alias("neg"))
                                 for s, lab in zip(score_cols, labels)]))
    return -best["neg"]


def class_score_columns(model: BayesModel, lam_index: int = 0, priors: dict | None = None):
    priors = priors if priors is not None else model.priors
    return [(F.lit(priors[lab]) + F.col(_col_name(lab, lam_index))) for lab in model.labels]


def score_rows(rows: DataFrame, idf: DataFrame, model: BayesModel,
               keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Per row: ``score_<class>`` columns and ``prediction``.

    ``rows`` must have ``terms`` (see ``news.with_terms``) and the ``keep``
    columns; ``idf`` is ``(bucket, idf)``.
    """
    cols = [_col_name(lab, 0) for lab in model.labels]
    sums = _per_row_sums(rows, idf, model.likelihoods, cols, keep, model.num_buckets)
    scores = class_score_columns(model)
    named = [s.alias(f"score_{i}") for i, s in enumerate(scores)]
    out = sums.select(*keep, *named)
    return out.withColumn("prediction",
                          best_label([F.col(f"score_{i}") for i in range(len(scores))], model.labels))


def class_scores_long(scored: DataFrame, model: BayesModel, key: str = "line_no") -> DataFrame:
    """Unpivot ``score_<i>`` columns to ``(key, label, score)``."""
    stacked = F.stack(F.lit(len(model.labels)),
                      *[x for i, lab in enumerate(model.labels) for x in (F.lit(lab), F.col(f"score_{i}"))]
                      ).alias("label", "score")
    return scored.select(key, stacked)


def sweep_predictions(rows: DataFrame, idf: DataFrame, stats: ClassStats,
                      lams: list[float], keep: tuple[str, ...] = ("line_no", "label")) -> DataFrame:
    """Predictions of every smoothing candidate in one pass over the rows.

    Returns ``(*keep, lambda, prediction)``: the per-row sums for all
    candidates and classes are computed by one aggregate.
    """
    likelihoods = likelihood_table(stats, lams)
    cols = [_col_name(lab, li) for li in range(len(lams)) for lab in stats.labels]
    sums = _per_row_sums(rows, idf, likelihoods, cols, keep, stats.num_buckets)
    preds = []
    for li, lam in enumerate(lams):
        priors = log_priors(stats, lam)
        scores = [F.lit(priors[lab]) + F.col(_col_name(lab, li)) for lab in stats.labels]
        preds.append(F.struct(F.lit(lam).alias("lambda"),
                              best_label(scores, stats.labels).alias("prediction")))
    return (sums.select(*keep, F.explode(F.array(*preds)).alias("p"))
                .select(*keep, "p.lambda", "p.prediction"))
