"""Line-oriented text input: one row per line of every file in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.paths import list_dirs, list_files
from marquee.sources.tables import read_table

ENCODING_SETTING = "spark.marquee.text.encoding"

_BROADCAST_SPLITS = 200_000
"""Up to so many input splits, all tasks get the table of their line offsets, about 200 bytes a split."""


def read_lines(spark: SparkSession, path: str, with_line_numbers: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Rows (file_name, line_no, value) for every line of every text file under `path`.

    Line numbers are 1-based positions within a file. They are computed without moving the
    lines: each input split reports its row count, a small per-split table turns the counts
    into offsets, and each line adds its position inside the split. Large files therefore
    never have to pass through a single task. Only beyond `_BROADCAST_SPLITS` splits are lines
    shuffled to their offsets. `encoding` is UTF-8, ISO-8859-1 or US-ASCII.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding).alias("value"),
    )
    if not with_line_numbers:
        return raw.select("file_name", "value")
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # A file's splits other than its last fill a partition each.
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= _BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).alias("line_no"),
        "value",
    )


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The line table `name` of a data folder, or the lines of the text files in `folder` if it
    holds no Parquet tables. The session's `spark.marquee.text.encoding` names the files' encoding."""
    files = list_files(spark, folder)
    if files and not any(n.endswith(".parquet") for n in files + list_dirs(spark, folder)):
        return read_lines(spark, folder, encoding=spark.conf.get(ENCODING_SETTING, "UTF-8"))
    return read_table(spark, folder, name)
