"""Aggregations that build lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_distinct_list(df: DataFrame, col: str, sep: str = ",", alias: str | None = None) -> DataFrame:
    """At most one row: the distinct non-null values of `col` in code-point order joined by
    `sep`. Empty input gives no row, not an empty string. The distinct step is a regular
    grouped aggregation, so only distinct values reach the final single-row merge."""
    name = alias or col
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return (
        values.agg(F.array_sort(F.collect_list(col)).alias("_vals"))
        .where(F.size("_vals") > 0)
        .select(F.array_join("_vals", sep).alias(name))
    )


def expand_counts_list(
    df: DataFrame, key: str | Sequence[str], value: str, alias: str
) -> DataFrame:
    """Per key, the sorted list of `value` with one element per input row (repeats kept).

    Rows are first counted per (key, value), so a key with very many rows ships at most
    one entry per distinct value; the final list is rebuilt from those counts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(value), F.col("_copies")))),
                lambda e: F.array_repeat(e[value], e["_copies"].cast("int")),
            )
        ).alias(alias)
    )


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "n") -> DataFrame:
    """Rows per key, repeats included (two-phase: partial counts per task, then merged)."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: str | Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Mean of `col` per key, in double; nulls are ignored."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*cols).agg(F.avg(F.col(col).cast("double")).alias(alias or f"avg_{col}"))


def tagged_union(tables: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of unlike tables by column name, each row tagged with its table's name;
    columns a table lacks are null."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
