"""Join operators. None forces a broadcast: with adaptive execution Spark broadcasts a
side only after measuring it below `spark.sql.adaptive.autoBroadcastJoinThreshold`, and
otherwise runs a sort-merge join.

A join splits a hot key's partition only if both sides were shuffled for that join. Keys that come
from an aggregation are already partitioned, so they are rebalanced first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def restrict_to(facts: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Facts whose key occurs in `keys` (a semi join): no columns are added and a key
    listed several times in `keys` does not multiply facts."""
    cols = [on] if isinstance(on, str) else list(on)
    return facts.join(keys.select(*cols).hint("rebalance"), cols, "left_semi")


def lookup(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Facts enriched from a dimension with one row per key; unmatched facts keep nulls, or go
    with `how="inner"`."""
    cols = [on] if isinstance(on, str) else list(on)
    return facts.join(dim.hint("rebalance"), cols, how)
