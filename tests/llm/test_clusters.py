"""Clustering compared with a plain implementation, and its bounds with sampled points."""

from hashlib import sha256
from math import floor, isfinite

import numpy as np

from lakehold.llm.clusters import _nearest, assign, cluster_vectors, loosening
from lakehold.llm.queries import embedding_clusters


def plain(rows, dimensions, k, rounds=5, scale=256):
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) by comparing everything in whole numbers."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and isfinite(x) for x in v)]
    kept = [(i, [floor(scale * float(x)) for x in v]) for i, v in kept]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, vectors in members.items():
            centroids[j] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = lambda c: sum(d for _, d, j in found if c in (None, j))
    return [(i, j, d, inertia(j), inertia(None), centroids[j]) for i, d, j in found]


def compared(frame, rows, **settings):
    found = [tuple(r) for r in cluster_vectors(frame, dimensions=settings["dimensions"], k=settings["k"]).collect()]
    assert sorted(found) == sorted(plain(rows, **settings))
    return found


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=8)).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 450)]  # copies
    rows += [(500, None), (501, []), (502, [1.0] * 7), (503, [float("nan")] * 8), (504, [None] * 8), (505, [float("inf")] * 8), (506, [0.0] * 8)]
    compared(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), rows, dimensions=8, k=12)


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [0.5, -0.25]), (2, [0.5, -0.25]), (3, [9.0, 1.0])]
    schema = "vec_id long, embedding array<float>, cluster string"
    frame = spark.createDataFrame([(*r, "own") for r in rows], schema)
    found = compared(frame, rows, dimensions=2, k=40)
    assert len({r[1] for r in found}) == 2  # of two equal centroids the first takes all
    assert cluster_vectors(frame.limit(0), dimensions=2).collect() == []


def test_large_components(spark):
    rows = [(i, [float(i * 9000), 70000.0 - i]) for i in range(20)] + [(99, [1e30, 0.0])]
    compared(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows[:-1], dimensions=2, k=3)


def test_loosening_bounds_every_point():
    rng = np.random.default_rng(5)
    gained = 0
    for _ in range(60):
        before = rng.normal(size=(5, 3)) * 4
        after = before + rng.normal(size=(5, 3)) * rng.choice([0, 0.3, 3], size=(5, 1))
        radii = rng.uniform(0, 3, 5)
        bound = loosening(radii, before, after)
        for i in range(5):
            away = rng.normal(size=(300, 3))
            x = before[i] + radii[i] * away / np.linalg.norm(away, axis=1)[:, None] * rng.uniform(0, 1, (300, 1)) ** 0.2
            nearer = np.linalg.norm(x[:, None] - before, axis=2) - np.linalg.norm(x[:, None] - after, axis=2)
            assert np.delete(nearer, i, 1).max() <= bound[i]
        gained += (bound < np.linalg.norm(after - before, axis=1).max() * 0.9).sum()
    assert gained > 60  # often much less than the farthest move


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(2000, 8)) * 20 + rng.integers(0, 4, (2000, 1)) * 400).astype(np.int64)
    before = np.arange(4)[:, None] * 400 + np.zeros((4, 8), np.int64)
    cluster, distance, lower = _nearest(x, before)
    after = before + rng.integers(-30, 30, before.shape)
    radii = np.sqrt([distance[cluster == i].max() for i in range(4)])
    found = assign(x, after, cluster, lower - loosening(radii, before.astype(float), after.astype(float))[cluster])
    assert found[3] < 200
    assert (found[0] == _nearest(x, after)[0]).all() and (found[1] == _nearest(x, after)[1]).all()


def test_query_on_odd_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    digest = lambda centroid: sha256(",".join(map(str, centroid)).encode()).hexdigest()
    expected = [(*r[:5], digest(r[5])) for r in plain(rows, 64, 40)]
    assert sorted(map(tuple, embedding_clusters(spark, odd_dir).collect())) == sorted(expected)
