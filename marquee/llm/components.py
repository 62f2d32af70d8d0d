"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Connects each node's neighbours to the smallest of them and itself: all larger ones, or
    the node and all smaller ones."""
    if only_larger:
        sides = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges.select("u", "v")
    least = sides.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    met = sides.join(least.hint("rebalance"), "u")
    if only_larger:
        moved = met.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = met.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (u, v) but the smallest of its component, with that one
    (node, component).

    Neighbours move to ever smaller nodes until every component is a star. A round never adds
    edges, and the number of rounds grows with the logarithm of a component's size. Edges with a
    null end and loops are left out."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = edges.where("u > v").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
