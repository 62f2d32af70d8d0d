"""Exact top-k search by inner product.

Queries are dealt into blocks and candidates into shards. Each pair of block and shard is one
task's work: a few matrix products over tiles of candidates, with a running list of the best k
for every query. The lists of all shards are then merged for each query, first within a
partition and then across them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

_TILE = 4096
_NONE = np.iinfo(np.int64).min
_SCORES = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in vectors.chunks], pa.int64()).to_numpy()
    return flat.reshape(len(vectors), -1)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that can't round."""
    largest = float(np.abs(queries).max()) * float(np.abs(tile).max()) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ tile.astype(float).T).astype(np.int64)
    return queries @ tile.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k best of each row, ties to the left."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > least, scores == least
    level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level)[1].reshape(len(scores), k)


def _search(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The k best candidates of a shard for each query of a block."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not candidates.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    candidates = candidates.sort_by("id")
    asked, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    q, c = _matrix(queries["vector"]), _matrix(candidates["vector"])
    top_ids, top = np.zeros((len(q), 0), np.int64), np.zeros((len(q), 0), np.int64)
    for at in range(0, len(c), _TILE):
        own = ids[at : at + _TILE]
        scores = _products(q, c[at : at + _TILE])
        scores[asked[:, None] == own] = _NONE
        new = _best(scores, k)
        # Ids ascend from tile to tile and within each, so the left of two equal scores wins.
        top_ids = np.hstack([top_ids, own[new]])
        top = np.hstack([top, np.take_along_axis(scores, new, 1)])
        kept = _best(top, k)
        top_ids, top = np.take_along_axis(top_ids, kept, 1), np.take_along_axis(top, kept, 1)
    found = top.ravel() != _NONE
    columns = np.repeat(asked, top.shape[1]), top_ids.ravel(), top.ravel()
    return pa.table([pa.array(x[found]) for x in columns], names=names)


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 2048, shard_rows: int = 32768
) -> DataFrame:
    """For each row of `queries`, the k rows of `candidates` with the highest inner product.

    Both have `id` (long) and `vector` (array<long>). Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id, and a query with fewer than k candidates gets all of them.
    A row is never its own candidate. Rows with a null vector, an empty one or a null component
    take no part, and vectors of different lengths aren't compared.
    """
    usable = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    queries = queries.select("id", "vector").where(usable)
    candidates = candidates.select("id", "vector").where(usable)
    blocks = -(-queries.count() // block_rows) or 1
    shards = -(-candidates.count() // shard_rows) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return rows.select(
            "id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    keys = ["length", "block", "shard"]
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
    offered = dealt(candidates, "shard", shards, "block", blocks).groupBy(*keys)
    lists = asked.cogroup(offered).applyInArrow(lambda q, c: _search(k, q, c), _SCORES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, steps: int = 1024) -> Column:
    """Components in whole steps of 1/`steps`, rounded down. A component that isn't a finite
    number becomes null."""

    def whole(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * steps))

    return F.transform(vector, whole)


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all others, by the inner
    product of quantised components."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors.where("id % 100 = 0"), vectors)
