"""Integer clustering against measuring every distance."""

import hashlib
import math

import numpy as np

from tollcast.llm import clustering

SCHEMA = "id long, vector array<double>, cluster string"


def _brute_force(rows, clusters, rounds):
    ids = [i for i, _ in rows]
    x = np.array([[math.floor(64 * v) for v in vector] for _, vector in rows])
    centroids = x[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]]
    for final in [False] * rounds + [True]:
        distances = ((x[:, None] - centroids) ** 2).sum(-1)
        found = distances.argmin(1)
        if not final:
            centroids = np.array([x[found == k].sum(0) // max(1, (found == k).sum()) if (found == k).any() else c for k, c in enumerate(centroids)])
    nearest = distances.min(1)
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()
    return {i: (k, d, nearest[found == k].sum(), nearest.sum(), digest(k)) for i, k, d in zip(ids, found, nearest)}


def test_clusters_equal_those_of_brute_force(spark):
    pick = np.random.default_rng(3)
    # Far from the origin, on few values so that distances tie, and with copies that empty some clusters.
    vectors = np.concatenate([pick.integers(-3, 4, (300, 6)) / 64 + 900, pick.normal(0, 2, (300, 6)), np.zeros((200, 6))])
    rows = [(i, vector) for i, vector in enumerate(vectors.tolist())]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5]
    frame = spark.createDataFrame([(*r, "x") for r in rows] + [(-1, v, "x") for v in odd], SCHEMA).repartition(4)
    found = clustering.clustered(frame, "id", "vector", dimensions=6, clusters=9).collect()
    assert len(found) == len(rows)
    assert {row.vec_id: tuple(row[1:]) for row in found} == _brute_force(rows, 9, 3)


def test_few_repeated_huge_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1e300, 0.0], "x"), (1, [1e300, 0.0], "x"), (None, [0.0, 0.0], "x")], SCHEMA)
    found = clustering.clustered(frame, "id", "vector", dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0)]
    empty = clustering.clustered(frame.limit(0), "id", "vector", dimensions=2)
    assert empty.collect() == [] and empty.schema.fieldNames() == frame.sparkSession.createDataFrame(found).schema.fieldNames()


def test_the_projected_distance_rules_out_most_centroids():
    pick = np.random.default_rng(5)
    centres = pick.integers(-3000, 3000, (20, 64))
    vectors = centres[pick.integers(0, 20, 2000)] + pick.integers(-40, 40, (2000, 64))
    away = vectors - vectors.mean(0)
    axes = clustering.Axes(vectors.mean(0), np.linalg.eigh(away.T @ away)[1][:, ::-1][:, :12])
    rotated = axes.rotate(vectors)
    projected = ((rotated[:, None] - axes.rotate(centres)) ** 2).sum(-1)
    exact = ((vectors[:, None] - centres) ** 2).sum(-1)
    assert (projected <= exact * (1 + 1e-9)).all()
    assert (projected <= exact.min(1)[:, None]).mean() < 0.1
