"""Exact k-means over whole-number vectors, by equal-average equal-variance search.

Centroids are sorted by the mean of their components.  A vector meets them
outward from its own mean; the means and the deviations around them bound each
distance from below, so most centroids are rejected without computing it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.workspace import stored


def largest_component(dims: int) -> int:
    """Components within this bound have squared distances that fit a signed 64-bit integer."""
    return int((2**62 / dims) ** 0.5 / 2)


class CentroidSearch:
    """Finds the nearest of a few centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.sorted = centroids[self.number]
        self.mean, self.deviation, self.norm = self._shape(self.sorted)

    @staticmethod
    def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean and deviation, scaled so that their differences bound the distance, and length."""
        values = vectors.astype(np.float64)
        mean = values.mean(axis=1)
        return (mean * values.shape[1] ** 0.5, np.linalg.norm(values - mean[:, None], axis=1),
                np.linalg.norm(values, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid number and squared distance of each vector; of equally near ones the smallest number."""
        k, n = len(self.number), len(vectors)
        mean, deviation, norm = self._shape(vectors)
        best, chosen = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
        slack = 1e-12 * (norm + self.norm.max()) + 1e-9  # more than the bounds' rounding errors
        right = np.searchsorted(self.mean, mean)
        left = right - 1
        active = np.arange(n)
        while len(active):
            a, b = left[active], right[active]
            gap_a = np.where(a >= 0, mean[active] - self.mean[np.maximum(a, 0)], np.inf)
            gap_b = np.where(b < k, self.mean[np.minimum(b, k - 1)] - mean[active], np.inf)
            go_left = gap_a <= gap_b
            gap, at = np.where(go_left, gap_a, gap_b), np.where(go_left, a, b)
            limit = np.sqrt(best[active].astype(np.float64)) + slack[active]
            going = gap <= limit  # else all further means are too far away as well
            active, at, gap, limit, go_left = active[going], at[going], gap[going], limit[going], go_left[going]
            left[active[go_left]] -= 1
            right[active[~go_left]] += 1
            near = np.hypot(gap, deviation[active] - self.deviation[at]) <= limit
            rows, at = active[near], at[near]
            apart = vectors[rows] - self.sorted[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], number[better]
        return chosen, best


def whole_vectors(column: str, *, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that can't be clustered.

    That is a null vector, one with another number of components, with a null,
    infinite or not-a-number component, or with one beyond `largest_component`.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(column, lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) <= largest_component(dims), F.lit(False)) & ~F.isnan(x))
    return F.when((F.size(column) == dims) & usable, scaled)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _cluster_sums(rows: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each cluster, summed in each partition first."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        count, total = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=object)
        for batch in batches:
            values = _matrix(batch.column(0), dims)
            chosen = search.nearest(values)[0]
            order = np.argsort(chosen, kind="stable")
            start = np.flatnonzero(np.diff(chosen[order], prepend=-1))
            if len(start):  # a batch's sums fit, those of a partition may not
                total[chosen[order][start]] += np.add.reduceat(values[order], start, axis=0).astype(object)
            count += np.bincount(chosen, minlength=k)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(used, pa.int32()), pa.array(count[used]),
            pa.array([[str(x) for x in total[c]] for c in used], pa.list_(pa.string())),
        ], names=["cluster", "n", "total"])

    found = rows.select("whole").mapInArrow(sums, "cluster int, n long, total array<string>")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dims)]
    return {r["cluster"]: (r["n"], [int(x) for x in r["totals"]]) for r in
            found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("totals")).collect()}


def cluster_vectors(vectors: DataFrame, *, id_column: str = "vec_id", column: str = "embedding", dims: int = 64,
                    scale: int = 256, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's id, ``cluster`` and squared ``distance``, and the final centroids.

    Components are scaled and rounded down to whole numbers (`whole_vectors`),
    so results don't depend on the order of additions.  The first centroids are
    the ``k`` vectors whose ids have the smallest hashes with ``seed``; each round
    assigns all vectors and moves every centroid that has any to their mean,
    rounded down.  Only sums for each cluster reach the driver.

    Repeated rows count and are returned each time; a null id is an id like any
    other, but gives no first centroid while others can.  Fewer than ``k``
    vectors give as many clusters, and none give an empty result.  Other columns
    are ignored.  The whole numbers and the result are written
    below the session's shared folder.
    """
    rows = stored(vectors.select(F.col(id_column), whole_vectors(column, dims=dims, scale=scale).alias("whole")
                                 ).where("whole is not null"), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "whole").limit(k).select("whole").collect()
    centroids = np.array([r["whole"] for r in first], dtype=np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, (n, total) in _cluster_sums(rows, centroids).items():
            moved[cluster] = [x // n for x in total]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            chosen, distance = search.nearest(_matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chosen, pa.int32()), pa.array(distance)], names=[id_column, "cluster", "distance"])

    schema = T.StructType([rows.schema[id_column], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    return stored(rows.mapInArrow(assign, schema), "clusters"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the distance sums of each row's cluster and of all, and the hash of its centroid.

    ``centroid_sha256`` is taken over the components as decimals joined by commas.
    """
    sums = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("d")).collect()}
    if not sums:
        return assigned.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    spelled = [",".join(map(str, c)) for c in centroids.tolist()]
    return assigned.select(
        "*", F.array(*(F.lit(sums.get(c, 0)).cast("long") for c in range(len(centroids))))[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.sha2(F.array(*map(F.lit, spelled))[F.col("cluster")], 256).alias("centroid_sha256"))
