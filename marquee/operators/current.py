"""Current version of a repeated dimension key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(
    df: DataFrame, key: str | Sequence[str], order: str = "line_no", cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the values of the row with the largest `order`, nulls included.

    Written as a grouped `max_by`, so each task first reduces its own rows (partial
    aggregation) and a key listed on very many lines never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != order]
    if not cols:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_cur")).select(
        *keys, *[F.col(f"_cur.{c}").alias(c) for c in cols]
    )
