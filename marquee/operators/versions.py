"""Change detection over ordered rows, without sorting a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_versions(
    rows: DataFrame, key: str, values: Sequence[str], file: str = "file_name", line: str = "line_no", segment_lines: int = 65536
) -> DataFrame:
    """Each key's versions: one row for every run of rows with equal `values`, nulls equal to nulls.

    Rows are ordered by `file`, then `line`, which together identify a row. A version has the first row of its run,
    with its number within the key (`version`, from 1) and whether it is the key's last (`is_current`).
    Values that return after a change make a new version.

    A key's rows are compared in segments of `segment_lines` lines of a file. Only one row for each segment, with
    its first and last values, is then ordered for the whole key, so a key with very many rows is spread
    over many tasks.
    """
    own = [key, file, "_segment"]
    cut = rows.select(key, file, line, F.struct(*values).alias("_value"), F.floor(F.col(line) / segment_lines).alias("_segment"))
    within = Window.partitionBy(*own).orderBy(line)
    compared = cut.withColumn("_before", F.lag("_value").over(within))
    starts = (
        compared.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_value")))
        .withColumn("_n", F.row_number().over(within))
        .drop("_before")
    )
    # One row for each segment: a segment's last run has its last value.
    segments = starts.groupBy(*own).agg(
        F.min_by("_value", line).alias("_first"), F.max_by("_value", line).alias("_last"), F.count(F.lit(1)).alias("_runs")
    )
    in_order = Window.partitionBy(key).orderBy(file, "_segment")
    before = F.lag("_last").over(in_order)
    # A segment that begins as the one before ends goes on with its version.
    goes_on = (before.isNotNull() & before.eqNullSafe(F.col("_first"))).cast("long")
    numbered = segments.select(*own, "_runs", goes_on.alias("_goes_on")).withColumn(
        "_upto", F.sum(F.col("_runs") - F.col("_goes_on")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    offsets = numbered.select(
        *own, "_goes_on", (F.col("_upto") - F.col("_runs")).alias("_offset"), F.max("_upto").over(Window.partitionBy(key)).alias("_all")
    )
    version = (F.col("_offset") + F.col("_n")).cast("int")
    return (
        starts.join(offsets, own)
        .where(F.col("_n") > F.col("_goes_on"))
        .select(key, version.alias("version"), "_value.*", file, line, (version == F.col("_all")).alias("is_current"))
    )
