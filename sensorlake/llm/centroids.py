"""Clusters vectors around centroids without comparing every vector with every centroid.

Centroids are sorted by the sum of their components.  A vector starts at the centroid whose sum is
nearest its own and scans outward in both directions.  Two inequalities reject centroids before their
distance is computed.  With ``d`` components, sums ``s`` and lengths ``v`` of the parts that deviate
from the mean, the squared distance is at least ``(s1 - s2)**2 / d`` and at least
``(s1 - s2)**2 / d + (v1 - v2)**2``.  The first grows outward, so it ends the scan.  What is left is
measured in whole numbers, so results are exact and don't depend on how the rows are partitioned.

A null vector, one with another number of components, or one with a null, non-finite or very large
component (beyond ``LARGEST`` once scaled) belongs to no cluster and is left out.  Repeated rows count
each.  Among equally near centroids the lowest number wins.  Fewer vectors than clusters give fewer
clusters, and an empty table an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import map_columns, read_columns, stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
#: Largest scaled component; squared distances of up to 4096 of them fit a 64-bit number.
LARGEST = 1 << 24


def scaled_vectors(vectors: DataFrame, dims: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vectors(vec_id, embedding)`` that are whole, with components ``floor(scale * x)`` as ``point``."""

    def convert(batch: pa.RecordBatch) -> dict:
        embedding = batch["embedding"]
        right = pc.fill_null(pc.equal(pc.list_value_length(embedding), dims), False)
        ids, embedding = batch["vec_id"].filter(right), embedding.filter(right)
        x = np.floor(scale * embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, dims)
        whole = (np.abs(x) <= LARGEST).all(axis=1)  # also false for what isn't a number
        return {"vec_id": ids.filter(pa.array(whole)), "point": list(x[whole].astype(np.int32))}

    return map_columns(vectors.select("vec_id", "embedding"), convert, "vec_id bigint, point array<int>")


def points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)


class NearestCentroid:
    """Finds the nearest of a few centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.number], sums[self.number]
        self.deviations = self._deviation(self.centroids, self.sums)

    @staticmethod
    def _deviation(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.sqrt(((x - (sums / x.shape[1])[:, None]) ** 2).sum(axis=1))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and the squared distance to it."""
        n, dims = x.shape
        k = len(self.sums)
        sums = x.sum(axis=1)
        deviations = self._deviation(x, sums)
        best = np.full(n, np.iinfo(np.int64).max)
        cluster = np.full(n, k)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        rows = np.arange(n)
        while len(rows):
            low, high = below[rows], above[rows]
            down = np.where(low >= 0, sums[rows] - self.sums[low], np.inf)
            up = np.where(high < k, self.sums[np.minimum(high, k - 1)] - sums[rows], np.inf)
            by_mean = np.minimum(down, up) ** 2 / dims
            scanned = np.isfinite(by_mean) & _may_reach(by_mean, best[rows])
            rows, by_mean, downward = rows[scanned], by_mean[scanned], (down <= up)[scanned]
            at = np.where(downward, low[scanned], high[scanned])
            below[rows[downward]] -= 1
            above[rows[~downward]] += 1
            # rounding must not reject a centroid, so the difference counts as a little smaller
            apart = np.abs(deviations[rows] - self.deviations[at]) - 1e-9 * (deviations[rows] + self.deviations[at])
            measured = _may_reach(by_mean + np.maximum(apart, 0) ** 2, best[rows])
            r, at = rows[measured], at[measured]
            distance = ((x[r] - self.centroids[at]) ** 2).sum(axis=1)
            number = self.number[at]
            nearer = (distance < best[r]) | ((distance == best[r]) & (number < cluster[r]))
            best[r[nearer]], cluster[r[nearer]] = distance[nearer], number[nearer]
        return cluster, best


def _may_reach(bound: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether a centroid at no less than ``bound`` may be as near as the best one so far."""
    return bound * (1 - 1e-12) <= best


def first_centroids(scaled: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose id hashes lowest, in the order of their hashes."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = scaled.orderBy(F.sha2(name, 256), "point").limit(clusters).select("point").collect()
    return np.array([r.point for r in rows], np.int64)


def moved_centroids(scaled: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    Tasks send one sum per centroid for each batch of rows, so neither a frequent vector nor a large
    cluster meets in one place."""
    dims = centroids.shape[1]
    search = NearestCentroid(centroids)

    def add_up(batch: pa.RecordBatch) -> dict:
        x = points(batch, dims)
        cluster, _ = search(x)
        found = np.unique(cluster)
        return {
            "cluster": found, "n": [(cluster == c).sum() for c in found],
            "sums": [x[cluster == c].sum(axis=0) for c in found],
        }

    sums = map_columns(scaled, add_up, "cluster int, n bigint, sums array<bigint>")
    each = sums.select("cluster", "n", F.posexplode("sums").alias("place", "total"))
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    out = centroids.copy()
    for r in each.groupBy("cluster", "place").agg(exact, F.sum("n").alias("n")).collect():  # centroids x components
        out[r.cluster, r.place] = int(r.total) // r.n
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMENSIONS, scale: int = SCALE, seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every whole vector, stored, and the final centroids."""
    scaled = stored(scaled_vectors(vectors, dims, scale), "scaled_vectors")
    centroids = first_centroids(scaled, clusters, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(scaled, centroids)
    search = NearestCentroid(centroids)

    def assign(batch: pa.RecordBatch) -> dict:
        cluster, distance = search(points(batch, dims))
        return {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}

    return stored(map_columns(scaled, assign, "vec_id bigint, cluster int, distance bigint"), "clustered_vectors"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and distance, with how tight its cluster and the whole clustering are."""
    assigned, centroids = cluster_vectors(read_columns(spark, folder, "embeddings", "vec_id", "embedding"))
    totals = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    named = [
        (i, totals[i], sum(totals.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist()) if i in totals
    ]
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(named, columns)), "cluster").select(  # a row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
