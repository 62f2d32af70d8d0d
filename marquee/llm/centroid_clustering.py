"""Clusters of integer vectors around centroids, exact to the last digit.

Centroids are sorted by the mean of their components. For each vector the search starts at its own
mean and goes outwards. It ends once the difference of means alone makes all other centroids too far
away, and skips a centroid if means and deviations together do. Only the others are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.vector_search import quantised
from marquee.session import stored
from marquee.sources.tables import read_table

_AT_ONCE = 4096
_LARGEST = 2**27
"""Squared distances of up to 256 components below this fit in 64 bits."""
_SLACK = 1 + 1e-9
"""Bounds are rounded; a centroid is only ruled out if it is clearly too far away."""


class NearestCentroid:
    """The nearest of some centroids (squared Euclidean distance, ties to the smaller number)."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.deviations = _sum_and_deviation(self.centroids)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector."""
        n, (k, length) = len(vectors), self.centroids.shape
        sums, deviations = _sum_and_deviation(vectors)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        label, best = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
        # Floating point is exact for small components, and faster.
        small = max(np.abs(vectors).max(initial=0), np.abs(self.centroids).max(initial=0)) ** 2 * 4 * length < 2**53
        vectors, centroids = (x.astype(float if small else np.int64) for x in (vectors, self.centroids))
        open_ = np.arange(n)
        while len(open_):
            l, r, own = left[open_], right[open_], sums[open_]
            below = np.where(l >= 0, own - self.sums[np.maximum(l, 0)], np.inf)
            above = np.where(r < k, self.sums[np.minimum(r, k - 1)] - own, np.inf)
            gap = np.minimum(below, above) ** 2 / length
            going = gap <= best[open_] * _SLACK
            going &= np.isfinite(gap)
            open_, gap, down = open_[going], gap[going], (below <= above)[going]
            at = np.where(down, left[open_], right[open_])
            left[open_] -= down
            right[open_] += ~down
            near = gap + (deviations[open_] - self.deviations[at]) ** 2 <= best[open_] * _SLACK + 1e-6
            rows, at = open_[near], at[near]
            apart = vectors[rows] - centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart).astype(np.int64), self.order[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
            label[rows[better]], best[rows[better]] = number[better], distance[better]
        return label, best


def _sum_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the components, and the vector's length after its mean is taken off."""
    sums, exact = vectors.sum(axis=1), vectors.astype(float)
    return sums, np.sqrt(np.maximum((exact**2).sum(axis=1) - sums.astype(float) ** 2 / vectors.shape[1], 0))


def _matrices(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a batch, some thousand at a time."""
    for at in range(0, len(batch), _AT_ONCE):
        part = batch.slice(at, _AT_ONCE)
        vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        if np.abs(vectors).max(initial=0) >= _LARGEST:
            raise ValueError(f"a vector has a component of {_LARGEST} or more")
        yield part["vec_id"], vectors


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids, each moved to the mean of its vectors. Tasks add up their own vectors, so what is
    shuffled depends on the number of tasks and not on how many vectors a centroid has."""
    k, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, n, total = NearestCentroid(centroids), np.zeros(k, np.int64), np.zeros((k, length), np.int64)
        for batch in batches:
            for _, part in _matrices(batch, length):
                label, _ = nearest(part)
                order = np.argsort(label, kind="stable")
                found, first, count = np.unique(label[order], return_index=True, return_counts=True)
                n[found] += count
                total[found] += np.add.reduceat(part[order], first, axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": n, "total": pa.array(list(total), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(add_up, "cluster long, n long, total array<long>").where("n > 0")
    merged = parts.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("col"))
    # A row for each centroid and component.
    out = centroids.copy()
    for cluster, place, n, total in merged.collect():
        out[cluster, place] = total // n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Each vector with its cluster after `rounds` rounds of k-means, in whole numbers throughout.

    `vectors` has `vec_id` (long) and `vector` (array<long>), all of one length and without nulls. The
    k vectors whose ids have the smallest hashes are the first centroids; with fewer vectors, all
    are. Each round moves a centroid to the mean of its vectors, rounded down; one without vectors
    stays. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    Rows that repeat a vector count on their own, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "vector"), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.vector for r in vectors.orderBy(drawn, "vector").limit(k).collect()]
    centroids = np.array(first or [[0]], np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            for ids, part in _matrices(batch, centroids.shape[1]):
                label, distance = nearest(part)
                yield pa.RecordBatch.from_arrays([ids, pa.array(label, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # At most k rows.
    return assigned.join(F.broadcast(spark.createDataFrame(about, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_centroid_clustering(spark: SparkSession, folder: str, length: int = 64) -> DataFrame:
    """The embeddings with `length` finite components, in 40 clusters."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding"), 256).alias("vector"))
    return cluster_vectors(vectors.where(F.size("vector") == length).where("forall(vector, x -> x IS NOT NULL)"))
