"""Exact clustering against a plain version that measures every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ferrule.llm.centroids import CentroidSearch, cluster_vectors, with_inertia


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    """Cluster and squared distance of each ``(id, whole numbers)``, and the centroids."""
    first = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [r[1] for r in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in rows if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(key, nearest(v)[1], nearest(v)[0]) for key, v in rows], centroids


def test_nearest_centroid_with_ties_and_large_numbers():
    draw = np.random.default_rng(6)
    for scale in (2, 300, 2**27):
        centroids, vectors = (draw.integers(-scale, scale, (n, 8), endpoint=True) for n in (30, 2000))
        centroids[7] = centroids[3]
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        chosen, distance = CentroidSearch(centroids).nearest(vectors)
        assert (chosen == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_of_odd_rows(spark):
    draw = np.random.default_rng(7)
    rows = [(i, draw.normal(size=4).round(3).tolist()) for i in range(80)]
    rows += [(90, rows[5][1]), (5, rows[5][1]), (5, rows[5][1]), (6, [0.0, -0.0, 1e-30, -1e-30]), (None, [1.0, 2.0, 3.0, 4.0])]
    left_out = [(91, None), (92, []), (93, [1.0] * 3), (94, [1.0] * 5), (95, [1.0, None, 1.0, 1.0]),
                (96, [1.0, math.nan, 1.0, 1.0]), (97, [math.inf, 1.0, 1.0, 1.0]), (98, [1e30, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows + left_out],
                                  "vec_id long, embedding array<double>, cluster int, distance double").repartition(3)
    settings = {"dims": 4, "k": 6, "rounds": 3}
    assigned, centroids = cluster_vectors(table, **settings)
    want, want_centroids = plain_clusters([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 6, 3)
    got = with_inertia(assigned, centroids).collect()
    assert centroids.tolist() == want_centroids
    assert sorted((r.vec_id or -1, r.cluster, r.distance) for r in got) == sorted((i or -1, c, d) for i, c, d in want)
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, want_centroids[r.cluster])).encode()).hexdigest()
    few, few_centroids = cluster_vectors(table.where("vec_id in (1, 2)"), **settings)
    assert len(few_centroids) == 2 and few.where("distance = 0").count() == 2
    none = with_inertia(*cluster_vectors(table.where("vec_id = 91"), **settings))
    assert none.count() == 0 and none.columns == with_inertia(assigned, centroids).columns
