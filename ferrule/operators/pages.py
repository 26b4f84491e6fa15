"""Evergreen page dump: validation, fields, labeled points, statistics, scaling.

A raw line is checked on its trimmed form ``s`` (characters at or below
U+0020 removed at both ends): it must have exactly 27 tab-separated parts;
after deleting every ``"``, parts 4-25 must be ``?`` or a number and part
26 a number.  Parts 4-25 are the 22 page statistics (``?`` reads as 0.0),
part 26 the label (0 short-lived, 1 evergreen).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.numbers import is_number
from ferrule.functions.text import strip_control
from ferrule.functions.vectors import dot_sql, sigmoid_sql
from ferrule.functions.vectors import sql_double

N_FIELDS = 27
FIRST_FEATURE = 4
N_FEATURES = 22
LABEL_FIELD = 26
MISSING = "?"


def _unquoted_fields(trimmed):
    return F.transform(F.split(trimmed, "\t"), lambda x: F.regexp_replace(x, '"', ""))


def validate_page_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, n_fields, status, fields)`` for every raw line.

    status is ``blank``, ``field_count``, ``bad_number`` or ``kept``; fields
    (the 27 unquoted parts) is set when there are exactly 27 parts.
    """
    s = strip_control(F.col("line"))
    staged = lines.select("line_no", s.alias("s"))
    n_fields = F.when(F.col("s") == "", F.lit(0)).otherwise(F.size(F.split(F.col("s"), "\t")))
    staged = staged.select("line_no", "s", n_fields.alias("n_fields"))
    fields = F.when(F.col("n_fields") == N_FIELDS, _unquoted_fields(F.col("s")))
    staged = staged.select("line_no", "n_fields", fields.alias("fields"))
    feature_ok = F.forall(F.slice("fields", FIRST_FEATURE + 1, N_FEATURES),
                          lambda x: (x == F.lit(MISSING)) | is_number(x))
    label_ok = is_number(F.get(F.col("fields"), LABEL_FIELD))
    status = (F.when(F.col("n_fields") == 0, F.lit("blank"))
              .when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
              .when(~(feature_ok & label_ok), F.lit("bad_number"))
              .otherwise(F.lit("kept")))
    return staged.select("line_no", F.col("n_fields").cast("int").alias("n_fields"),
                         status.alias("status"), "fields")


def page_fields(validated: DataFrame) -> DataFrame:
    """The 27 unquoted fields of every line with exactly 27 parts."""
    return validated.where(F.col("status").isin("kept", "bad_number")).select("line_no", "fields")


def labeled_points(validated: DataFrame) -> DataFrame:
    """``(line_no, label, features, n_missing)`` for kept lines."""
    kept = validated.where(F.col("status") == "kept")
    raw = F.slice("fields", FIRST_FEATURE + 1, N_FEATURES)
    features = F.transform(raw, lambda x: F.when(x == F.lit(MISSING), F.lit(0.0)).otherwise(x.try_cast("double")))
    n_missing = F.size(F.filter(raw, lambda x: x == F.lit(MISSING)))
    return kept.select("line_no",
                       F.get(F.col("fields"), LABEL_FIELD).try_cast("double").alias("label"),
                       features.alias("features"),
                       n_missing.cast("int").alias("n_missing"))


def page_quarantine(validated: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return validated.where(F.col("status") != "kept").select("line_no", "n_fields", "status")


def feature_stats(points: DataFrame, features_col: str = "features", n_features: int = N_FEATURES) -> DataFrame:
    """Per position j: n, mean, sample variance, max, min and non-zero count.

    One aggregate over the arrays (no explode): every partition ships a
    single partial row.
    """
    f = F.col(features_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(n_features):
        x = f[j]
        aggs += [F.avg(x).alias(f"mean_{j}"), F.var_samp(x).alias(f"var_{j}"),
                 F.max(x).alias(f"max_{j}"), F.min(x).alias(f"min_{j}"),
                 F.count(F.when(x != 0.0, 1)).alias(f"nz_{j}")]
    wide = points.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"mean_{j}").alias("mean"),
                              F.col(f"var_{j}").alias("variance"), F.col(f"max_{j}").alias("max"),
                              F.col(f"min_{j}").alias("min"), F.col(f"nz_{j}").alias("nonzero"))
                     for j in range(n_features)])
    return (wide.select("n", F.explode(rows).alias("r"))
                .select(F.col("r.j").cast("int").alias("j"), F.col("n").cast("bigint").alias("n"),
                        "r.mean", "r.variance", "r.max", "r.min",
                        F.col("r.nonzero").cast("bigint").alias("nonzero")))


def fit_scaler(points: DataFrame, features_col: str = "features", n_features: int = N_FEATURES) -> DataFrame:
    """``(j, mean, std)`` with the sample standard deviation (0.0 if n < 2)."""
    f = F.col(features_col)
    aggs = []
    for j in range(n_features):
        aggs += [F.avg(f[j]).alias(f"mean_{j}"), F.stddev_samp(f[j]).alias(f"std_{j}")]
    wide = points.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"mean_{j}").alias("mean"),
                              F.coalesce(F.col(f"std_{j}"), F.lit(0.0)).alias("std"))
                     for j in range(n_features)])
    return wide.select(F.explode(rows).alias("r")).select(F.col("r.j").cast("int").alias("j"), "r.mean", "r.std")


def scaler_arrays(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """The scaler's means and deviations in position order (model-sized)."""
    rows = sorted(scaler.collect(), key=lambda r: r["j"])
    return [r["mean"] for r in rows], [r["std"] for r in rows]


def scale_features(points: DataFrame, means: list[float], stds: list[float],
                   features_col: str = "features", out_col: str = "scaled") -> DataFrame:
    """``(x - mean) / std`` per entry; 0.0 where std is 0.

    One array of plain arithmetic with the statistics as literals, so the
    projection compiles into the stage's generated code.
    """
    entries = [
        "0D" if sd == 0.0 else f"({features_col}[{j}] - {sql_double(mu)}) / {sql_double(sd)}"
        for j, (mu, sd) in enumerate(zip(means, stds))
    ]
    return points.withColumn(out_col, F.expr(f"array({', '.join(entries)})"))


def score_lines(lines: DataFrame, weights: list[float], means: list[float], stds: list[float]) -> DataFrame:
    """``(line_no, status, label, probability, prediction)`` of raw lines under a standardized linear model.

    The label field may be missing.  status is ``blank``, ``field_count``,
    ``bad_number`` or ``scored``; lines that aren't scored get nulls.
    """
    staged = lines.select("line_no", strip_control(F.col("line")).alias("s"))
    staged = staged.select("line_no", "s", _unquoted_fields(F.col("s")).alias("fields"))
    raw = F.slice("fields", FIRST_FEATURE + 1, N_FEATURES)
    status = (F.when(F.col("s") == "", "blank")
              .when(~F.size("fields").isin(N_FIELDS - 1, N_FIELDS), "field_count")
              .when(~F.forall(raw, lambda x: (x == F.lit(MISSING)) | is_number(x)), "bad_number")
              .otherwise("scored"))
    features = F.transform(raw, lambda x: F.when(x == F.lit(MISSING), F.lit(0.0)).otherwise(x.try_cast("double")))
    label = F.get(F.col("fields"), LABEL_FIELD)
    read = staged.select("line_no", status.alias("status"), F.when(status == "scored", features).alias("features"),
                         F.when(is_number(label), label.try_cast("double")).alias("label"))
    scaled = scale_features(read, means, stds).withColumn("margin", F.expr(dot_sql("scaled", weights)))
    good = F.col("status") == "scored"
    return scaled.select("line_no", "status", F.when(good, F.col("label")).alias("label"),
                         F.when(good, F.expr(sigmoid_sql("margin"))).alias("probability"),
                         F.when(good, (F.col("margin") > 0).cast("double")).alias("prediction"))
