"""Linear models fitted by full-batch gradient descent (no intercept).

Starting from ``w = 0``, for ``t = 1, 2, ..., T``::

    eta   = step / sqrt(t)
    g     = average over training rows of r(w . x, y) * x
    w_new = w * (1 - eta * reg) - eta * g
    stop after step t when t > 1 and |w_new - w| < 0.001 * max(|w_new|, 1)

with residual ``r = sigmoid(m) - y`` (logistic), ``-z`` when ``z m < 1``
else 0 with ``z = 2y - 1`` (hinge) or ``m - y`` (squared).

Features are dense (``array<double>``) or sparse (`SPARSE`); sparse rows suit
encodings of many thousand positions.  Each step is one pass over the (cached)
training rows, as products over their Arrow batches, and several candidate fits
share that pass.  Candidates that differ only
in their iteration count are snapshots of one trajectory, since the step
schedule depends only on ``t``.

Squared loss needs only ``X^T X`` and ``X^T y``: ``g = (X^T X w - X^T y) / n``.
``squared_descent`` gathers those in one pass and runs the iterations on the
driver.  They take the square of the width in memory, so wide encodings are
fitted by ``descend``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.vectors import dot_sql

CONVERGENCE_TOL = 0.001
FAN_IN = 32  # partial results that one task, or the driver, adds up

# Places and values of a row's entries; all others are 0.
SPARSE = "struct<positions: array<int>, values: array<double>>"


@dataclass
class Candidate:
    """One fit: which feature column, loss, step, regularization, iterations.

    ``snapshots`` lists iteration counts whose weights are also recorded
    (a count past an early stop records the final weights).  Rows whose
    column ``fold`` equals ``left_out`` take no part in the fit.
    """
    name: str
    features: str
    loss: str = "logistic"
    step: float = 1.0
    reg: float = 0.0
    iterations: int = 100
    snapshots: tuple[int, ...] = ()
    left_out: int | None = None
    weights: np.ndarray | None = None
    steps_taken: int = 0
    recorded: dict[int, tuple[np.ndarray, int]] = field(default_factory=dict)
    done: bool = False


def _residual(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    if loss == "logistic":
        with np.errstate(over="ignore"):  # a margin far below zero gives 0
            return 1.0 / (1.0 + np.exp(-margin)) - label
    if loss == "hinge":
        z = 2.0 * label - 1.0
        return np.where(z * margin < 1.0, -z, 0.0)
    if loss == "squared":
        return margin - label
    raise ValueError(f"unknown loss {loss!r}")


def _converged(w_old: np.ndarray, w_new: np.ndarray) -> bool:
    diff = float(np.linalg.norm(w_new - w_old))
    return diff < CONVERGENCE_TOL * max(float(np.linalg.norm(w_new)), 1.0)


class DenseRows:
    """The rows of an Arrow column of arrays, as one matrix."""

    def __init__(self, column: pa.Array, width: int):
        self.matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self.matrix @ weights

    def weighted_sum(self, factors: np.ndarray) -> np.ndarray:
        return factors @ self.matrix


class SparseRows:
    """The rows of an Arrow column of `SPARSE` structs."""

    def __init__(self, column: pa.StructArray, width: int):
        positions, values = column.flatten()
        lengths = np.diff(positions.offsets.to_numpy())
        self.n, self.width, self.row = len(lengths), width, np.repeat(np.arange(len(lengths)), lengths)
        self.positions = positions.flatten().to_numpy(zero_copy_only=False)
        self.values = values.flatten().to_numpy(zero_copy_only=False)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.positions], minlength=self.n)

    def weighted_sum(self, factors: np.ndarray) -> np.ndarray:
        return np.bincount(self.positions, self.values * factors[self.row], minlength=self.width)


def _rows(column: pa.Array, width: int) -> DenseRows | SparseRows:
    return (SparseRows if pa.types.is_struct(column.type) else DenseRows)(column, width)


def _sums_batch(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, totals.values())])
    values = np.concatenate([np.zeros(0), *totals.values()])
    return pa.RecordBatch.from_arrays([
        pa.array(totals, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
    ], names=["key", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for key, sums in zip(batch.column("key").to_pylist(), batch.column("sums")):
            totals[key] = totals.get(key, 0.0) + sums.values.to_numpy(zero_copy_only=False)
    return totals


def partition_sums(data: DataFrame, partial) -> dict[str, np.ndarray]:
    """Add up the arrays that ``partial`` gives for each partition's batches, by key.

    ``partial`` turns an iterator of batches into a dictionary.  The results of
    many partitions are added up in a tree, so neither the driver nor a task
    holds more than about `FAN_IN` of them.
    """
    schema = "key string, sums array<double>"
    parts, n = data.mapInArrow(lambda batches: iter([_sums_batch(partial(batches))]), schema), data.rdd.getNumPartitions()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        parts = parts.repartition(n).mapInArrow(lambda batches: iter([_sums_batch(_add_up(batches))]), schema)
    return _add_up(parts.toArrow().to_batches())


def _gradient_sums(data: DataFrame, candidates: list[Candidate], n_features: int) -> np.ndarray:
    """Sum of ``residual * x`` over all rows, one line per candidate.

    Weights travel to the tasks as data, so the plan is the same in every step.
    """
    columns = data.columns
    fits = [(columns.index(c.features), c.loss, c.weights, c.left_out) for c in candidates]
    fold_at = columns.index("fold") if "fold" in columns else None

    def partial(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros((len(fits), n_features))
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            rows = {i: _rows(batch.column(i), n_features) for i in {i for i, *_ in fits}}
            fold = None if fold_at is None else batch.column(fold_at).to_numpy(zero_copy_only=False)
            for k, (i, loss, weights, left_out) in enumerate(fits):
                residual = _residual(loss, rows[i].margins(weights), label)
                if left_out is not None:
                    residual = np.where(fold == left_out, 0.0, residual)
                total[k] += rows[i].weighted_sum(residual)
        return {"all": total.ravel()}

    return partition_sums(data, partial)["all"].reshape(len(fits), n_features)


def descend(train: DataFrame, candidates: list[Candidate], n_features: int,
            label_col: str = "label") -> list[Candidate]:
    """Run every candidate to its iteration count or early stop, sharing passes.

    ``train`` holds the training rows with one dense or sparse column per
    feature set used by the candidates.  It is persisted for the loop.
    """
    feature_cols = sorted({c.features for c in candidates})
    fold = ["fold"] if any(c.left_out is not None for c in candidates) else []
    data = (train.select(F.col(label_col).cast("double").alias(label_col), *feature_cols, *fold)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        n = data.count()
        in_fold = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()} if fold else {}
        used = {c.name: n - in_fold.get(c.left_out, 0) for c in candidates}
        for c in candidates:
            c.weights = np.zeros(n_features)
            c.steps_taken = 0
            c.recorded = {}
            c.done = used[c.name] == 0 or c.iterations <= 0
        t = 0
        while active := [c for c in candidates if not c.done]:
            t += 1
            for c, sums in zip(active, _gradient_sums(data, active, n_features)):
                eta = c.step / math.sqrt(t)
                w_new = c.weights * (1.0 - eta * c.reg) - eta * sums / used[c.name]
                stop = t > 1 and _converged(c.weights, w_new)
                c.weights = w_new
                c.steps_taken = t
                if t in c.snapshots:
                    c.recorded[t] = (w_new.copy(), t)
                c.done = stop or t >= c.iterations
        for c in candidates:
            for s in c.snapshots:
                if s not in c.recorded:
                    c.recorded[s] = (c.weights.copy(), c.steps_taken)
        return candidates
    finally:
        data.unpersist()


def gram_statistics(train: DataFrame, n_features: int, features_col: str = "features", label_col: str = "label",
                    group: str | None = None) -> dict[str | None, tuple[np.ndarray, np.ndarray, int]]:
    """``X^T X``, ``X^T y`` and ``n`` of each ``group`` in one pass; without groups, under the key None.

    Each partition multiplies its own rows; what it passes on doesn't grow with them.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            x, y = DenseRows(batch.column(0), n_features).matrix, batch.column(1).to_numpy(zero_copy_only=False)
            of = np.asarray(batch.column(2).to_pylist())
            for key in set(of.tolist()):
                a, b = x[of == key], y[of == key]
                totals[key] = totals.get(key, 0.0) + np.concatenate([(a.T @ a).ravel(), b @ a, [len(a)]])
        return totals

    of = F.lit("all") if group is None else F.col(group)
    sums = partition_sums(train.select(features_col, F.col(label_col).cast("double"), of), partial)
    square = n_features ** 2
    return {None if group is None else key: (s[:square].reshape(n_features, n_features), s[square:-1], int(s[-1]))
            for key, s in sums.items()}


def squared_descent(train: DataFrame, n_features: int, step: float = 0.01, iterations: int = 100,
                    reg: float = 0.0, features_col: str = "features",
                    label_col: str = "label") -> tuple[np.ndarray, int]:
    """Least squares by gradient descent from one pass of sufficient statistics."""
    found = gram_statistics(train, n_features, features_col, label_col)
    if not found:
        return np.zeros(n_features), 0
    return squared_steps(*found[None], step, iterations, reg)


def squared_steps(gram: np.ndarray, xty: np.ndarray, n: int, step: float = 0.01, iterations: int = 100,
                  reg: float = 0.0) -> tuple[np.ndarray, int]:
    """The descent itself, for the sums of ``n`` rows."""
    w = np.zeros(len(xty))
    taken = 0
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        g = (gram @ w - xty) / n
        w_new = w * (1.0 - eta * reg) - eta * g
        stop = t > 1 and _converged(w, w_new)
        w = w_new
        taken = t
        if stop:
            break
    return w, taken


def weights_table(spark, weights: np.ndarray, iterations: int) -> DataFrame:
    """``(j, weight, iterations)``, one row per position."""
    rows = [(int(j), float(w), int(iterations)) for j, w in enumerate(weights)]
    return spark.createDataFrame(rows, "j int, weight double, iterations int")


def weights_from_table(table: DataFrame) -> tuple[np.ndarray, int]:
    rows = sorted(table.collect(), key=lambda r: r["j"])
    return np.array([r["weight"] for r in rows], dtype=float), (rows[0]["iterations"] if rows else 0)


def with_margin(df: DataFrame, weights: np.ndarray, features_col: str = "features",
                out_col: str = "margin") -> DataFrame:
    return df.withColumn(out_col, F.expr(dot_sql(features_col, [float(w) for w in weights])))


def binary_predictions(df: DataFrame, weights: np.ndarray, features_col: str = "features") -> DataFrame:
    """``margin = w . x`` and a hard prediction: 1.0 when the margin is above 0."""
    scored = with_margin(df, weights, features_col)
    return scored.withColumn("prediction", F.when(F.col("margin") > 0.0, F.lit(1.0)).otherwise(F.lit(0.0)))
