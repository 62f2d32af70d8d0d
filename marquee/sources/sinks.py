"""Writing results as text lines.

Outputs always go to a new folder: Spark's default save mode refuses to write into an
existing path, so an earlier result is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame, path: str, line: Column, order: Sequence[Column] | None = None
) -> None:
    """Write one text line per row. With `order`, part files follow that order globally
    (a range-partitioned sort), so concatenating them in name order gives a sorted file."""
    out = df.orderBy(*order) if order else df
    out.select(line.alias("value")).write.mode("errorifexists").text(path)


def tab_line(*cols: Column | str) -> Column:
    """Fields joined by tabs, Hadoop style; a null field is written as an empty string."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def write_report(
    df: DataFrame, path: str, line: Column, order: Sequence[Column], header: str | None = None
) -> None:
    """Write a small, already bounded result (a top-k report) as one ordered file,
    optionally preceded by a header line. `order` holds sort expressions over df's columns."""
    body = df.select("*", F.lit(1).alias("_part"), line.alias("_line"))
    if header is not None:
        head = df.sparkSession.createDataFrame([(0, header)], "_part int, _line string")
        body = body.unionByName(head, allowMissingColumns=True)
    (
        body.repartition(1)
        .sortWithinPartitions(F.col("_part"), *order)
        .select(F.col("_line").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_key_values(spark, path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Read tab-separated lines written by `write_lines` back into typed columns. The last
    field keeps any further tabs; an empty field of a non-text column reads as null."""
    parts = F.split(F.col("value"), "\t", len(schema))

    def field(i: int, t: str) -> Column:
        piece = F.get(parts, i)
        return piece if t == "string" else F.when(piece != "", piece.cast(t))

    return spark.read.text(path).select(*[field(i, t).alias(n) for i, (n, t) in enumerate(schema)])
