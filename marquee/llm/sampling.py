"""A bounded, repeatable sample of each label's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """Of each label, the `limit` rows with the smallest hashes of their doc_id, or all if there are fewer.

    Counts tell below which hash about half as many again stand. Only those rows are ranked, so what
    reaches one task doesn't grow with the table. Labels should be few; their counts go to every task."""
    packed = rows.select(F.struct("*").alias("row"), F.col(label).alias("label"), F.xxhash64("doc_id").alias("place"))
    counts = packed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # Fewer than `limit` hashes in this part of the range are as good as impossible.
    highest = (1.5 * limit + 300) / F.col("n") * 2.0**64 - 2.0**63
    near = packed.join(F.broadcast(counts), "label").where(F.col("place") <= highest)
    order = Window.partitionBy("label").orderBy("place", "row.doc_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select("row.*")
