"""Clusters of embeddings around centroids (k-means), in whole numbers so that reruns agree exactly.

Each vector keeps a lower bound of its distance to all centroids but its own. When centroids
move, the bound is loosened. Instead of by the farthest move, this is done by what the moves
can mean for the sphere that holds the vector's cluster, which the plane through the sphere's
centre and the move shows: a centroid that passes the sphere sideways hardly comes nearer.
Vectors nearer to their own centroid than the bound stay; only the others are compared with all
centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.config import hadoop_delete_own
from lakehold.llm.storage import fresh_folder

#: Larger components could take squared distances out of the range of a long.
LARGEST = 1 << 26
#: Up to here, doubles hold all whole numbers exactly.
EXACT = 1 << 53
#: Parts of a centroid's move that are bounded one by one.
STEPS = 16
#: Room for rounding in comparisons of distances.
ROUNDING = 1e-9


def loosening(radii: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the other centroids may come nearer to any point of each cluster's sphere.

    Spheres have their centres at ``before`` and hold the vectors assigned there. While a
    centroid moves, its distance to a point shrinks by the cosine of the angle between the move
    and the point. That angle only grows on the way, so its least value at the start of each
    part of the move bounds the part. Negative where all others move away.
    """
    move = after - before
    moved = np.linalg.norm(move, axis=1)
    apart = before[:, None] - before[None]  # from j (second) to i (first)
    along = np.einsum("ijd,jd->ij", apart, move / np.maximum(moved, 1e-300)[:, None])
    aside = np.sqrt(np.maximum((apart**2).sum(2) - along**2, 0))
    nearer = np.zeros_like(along)
    for step in range(STEPS):
        ahead = along - moved * step / STEPS
        distance = np.hypot(ahead, aside)
        inside = radii[:, None] >= distance
        half = np.arcsin(np.where(inside, 0, radii[:, None] / np.where(inside, 1, distance)))
        angle = np.where(inside, 0, np.maximum(np.arctan2(aside, ahead) - half, 0))
        nearer += np.cos(angle) * moved / STEPS
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1) + ROUNDING * (1 + moved.max())


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max()))
    kind = np.float64 if x.shape[1] * (2 * most) ** 2 < EXACT else np.int64
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a**2).sum(1)[:, None] - 2 * (a @ b.T) + (b**2).sum(1)).astype(np.int64)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals), its squared distance, and a lower bound for the others."""
    squared, rows = _squared(x, centroids), np.arange(len(x))
    cluster = squared.argmin(1)
    distance = squared[rows, cluster]
    others = squared.astype(np.float64)
    others[rows, cluster] = np.inf
    return cluster, distance, np.sqrt(others.min(1)) * (1 - ROUNDING)


def assign(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Assign rows again whose ``lower`` bounds already allow for the centroids' moves.

    Returns cluster, squared distance and lower bound, and how many rows had to be compared
    with all centroids.
    """
    apart = x.astype(np.int64) - centroids[cluster]
    distance = (apart**2).sum(1)
    unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + ROUNDING) + ROUNDING < lower))
    cluster, lower = cluster.copy(), lower.copy()
    cluster[unsure], distance[unsure], lower[unsure] = _nearest(x[unsure], centroids)
    return cluster, distance, lower, len(unsure)


def cluster_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = 256, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster the vectors (vec_id, embedding) of one length around ``k`` centroids.

    Components become whole numbers, floor(``scale`` * x). The first centroids are the vectors
    whose ids come first by a hash with ``seed``. Each round assigns all vectors to their
    nearest centroid and moves the centroids to the rounded-down means; a last assignment
    follows. Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid): distances are
    squared, inertias their sums over the cluster and over all.

    Null vectors and those of another length, with null or non-finite components or with
    components beyond 2**26 after scaling are left out. Repeated rows count each on their own. With
    fewer vectors than ``k`` there are as many clusters as vectors. No vectors give no rows. Rows
    without an id take part, but never start a cluster while others can.
    """
    spark, vector = embeddings.sparkSession, F.col("embedding")
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = embeddings.select("vec_id", "embedding").filter((F.size(vector) == dimensions) & fits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = kept.orderBy(F.asc_nulls_last(order), "embedding").limit(k).select("embedding").collect()
    whole = lambda values: np.floor(np.asarray(values, np.float64) * scale).astype(np.int64)
    centroids = whole([r[0] for r in drawn]).reshape(-1, dimensions)

    id_type = kept.schema["vec_id"].dataType.simpleString()
    summary = "n long, radius double, spread long, totals array<long>"
    schema = f"vec_id {id_type}, vector binary, cluster int, distance long, lower double, {summary}"

    def pass_over(rows: DataFrame, centroids: np.ndarray, loosen: np.ndarray | None) -> DataFrame:
        """Vectors with their clusters and bounds, and from every task a summary row per cluster."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k = len(centroids)
            n, radius, spread, totals = np.zeros(k, np.int64), np.zeros(k), np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
            for batch in (b for b in batches if len(b)):
                if loosen is None:
                    x = whole(batch["embedding"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, dimensions)
                    cluster, distance, lower = _nearest(x, centroids)
                    vector = pa.array([v.tobytes() for v in x.astype("<i4")], pa.binary())
                else:
                    vector = batch["vector"]
                    x = np.frombuffer(b"".join(vector.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)
                    before = batch["cluster"].to_numpy()
                    cluster, distance, lower, _ = assign(x, centroids, before, batch["lower"].to_numpy() - loosen[before])
                n += np.bincount(cluster, minlength=k)
                np.maximum.at(radius, cluster, np.sqrt(distance) * (1 + ROUNDING))
                np.add.at(spread, cluster, distance)
                np.add.at(totals, cluster, x)
                columns = [batch["vec_id"], vector, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower)]
                yield _rows(columns, len(batch))
            used = np.flatnonzero(n)
            yield _rows([None, None, pa.array(used, pa.int32()), None, None, *map(pa.array, (n[used], radius[used], spread[used], totals[used].tolist()))], len(used))

        def _rows(columns: list, size: int) -> pa.RecordBatch:
            columns = [*columns, *[None] * (len(names) - len(columns))]
            return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else c.cast(t) for c, t in zip(columns, types, strict=True)], names)

        read = ["vec_id", "embedding"] if loosen is None else ["vec_id", "vector", "cluster", "lower"]
        return rows.select(read).mapInArrow(run, schema)

    id_arrow = kept.select("vec_id").limit(0).toArrow().schema.field(0).type
    names = ["vec_id", "vector", "cluster", "distance", "lower", "n", "radius", "spread", "totals"]
    types = [id_arrow, pa.binary(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.int64(), pa.list_(pa.int64())]

    rows, loosen, made = kept, None, set()
    for moves in reversed(range(rounds + 1)) if len(centroids) else ():
        path, old = fresh_folder(spark, "clusters"), set(made)
        made.add(path)
        pass_over(rows, centroids, loosen).write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        rows = stored.filter("n IS NULL")
        for used in old:  # only the newest table is read from here on
            hadoop_delete_own(spark, used, made)
        sums = [F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(dimensions)]
        found = stored.filter("n IS NOT NULL").groupBy("cluster").agg(F.sum("n"), F.max("radius"), F.sum("spread"), *sums).collect()  # one row per cluster
        if moves:
            radii, moved = np.zeros(len(centroids)), centroids.copy()
            for c, n, radius, _, *totals in found:
                radii[c], moved[c] = radius, [t // n for t in totals]
            loosen, centroids = loosening(radii, centroids.astype(float), moved.astype(float)), moved
    if not len(centroids):
        found, rows = [], spark.createDataFrame([], schema)
    ends = spark.createDataFrame([(c, spread, sum(f[3] for f in found), centroids[c].tolist()) for c, _, _, spread, *_ in found], "c int, cluster_inertia long, inertia long, centroid array<long>")
    # one row per cluster
    result = rows.join(F.broadcast(ends), F.col("cluster") == F.col("c"))
    return result.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
