"""Top-k and bottom-k with bounded memory.

Neither operator sorts or windows the whole input in one task: the candidates are cut per
partition first (Spark's TakeOrderedAndProject keeps at most k rows per task), and only
the small cut is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import checkpoint_root


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most k, where rank = 1 + the number of rows with a strictly
    larger `measure`. Ties at the cut are all kept; rows with a null measure never rank.

    Only the k largest distinct values can reach rank k. They are found from the table of
    distinct values with their multiplicities (one row per value), ranked there, and the
    at most k ranked values are broadcast back to select the rows.

    The ranked values are matched back by equality, so both uses must see the same
    numbers. A floating-point measure (a mean, say) can differ in its last bits between
    two evaluations, because Spark merges partial sums in shuffle-fetch order; such an
    input is checkpointed to the shared folder once and both uses read that copy.
    """
    if isinstance(df.schema[measure].dataType, (T.DoubleType, T.FloatType)):
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    levels = (
        df.where(F.col(measure).isNotNull())
        .groupBy(measure)
        .agg(F.count(F.lit(1)).alias("_at_level"))
        .orderBy(F.col(measure).desc())
        .limit(k)
    )
    above = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(
        measure,
        (F.coalesce(F.sum("_at_level").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranked), measure)


def bottom_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    position_col: str | None = None,
    position_order: Sequence[Column] | None = None,
) -> DataFrame:
    """The first k rows under `order` (a total order: add a tie-break column), computed
    with a per-task cut. With `position_col`, each kept row gets its 1-based place in
    `position_order` (default: `order`)."""
    cut = df.orderBy(*order).limit(k)
    if position_col is None:
        return cut
    w = Window.orderBy(*(position_order or order))
    return cut.withColumn(position_col, F.row_number().over(w).cast("int"))
