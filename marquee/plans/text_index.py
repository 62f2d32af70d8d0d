"""A search index of text files: for every word, the files and lines that hold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import tokens
from marquee.plans.words import TOKENS_SQL_EXPR
from marquee.session import new_folder
from marquee.sources.paths import require_absent
from marquee.sources.text import read_line_table

_PARTS = 64
"""Folders of an index. One word is in one of them."""


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_PARTS)).cast("int")


def text_index_job(lines: DataFrame, out: str) -> DataFrame:
    """Write the index to `out` and return it: word, file_name, n (occurrences in the file) and lines (the line numbers,
    ascending). Words are told apart byte for byte.

    Occurrences are added up per line before lines are gathered. Words are sorted within their folder, so a
    lookup (`find_word`) reads only some blocks of one folder.
    """
    spark = lines.sparkSession
    require_absent(spark, out)
    per_line = lines.select("file_name", "line_no", F.explode(tokens("value")).alias("word")).groupBy("word", "file_name", "line_no")
    index = per_line.agg(F.count(F.lit(1)).alias("n")).groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )
    parted = index.withColumn("part", _part(F.col("word"))).repartitionByRange("part", "word", "file_name")
    parted.sortWithinPartitions("part", "word", "file_name").write.partitionBy("part").parquet(out)
    return spark.read.parquet(out).drop("part")


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The files and lines that hold a word, from the index written to the folder `index`."""
    return spark.read.parquet(index).where((F.col("part") == _part(F.lit(word))) & (F.col("word") == word)).drop("part")


TEXT_INDEX_JOB_SQL = f"""
WITH t AS (SELECT file_name, line_no, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines)
SELECT word, file_name, count(*) AS n, list_sort(list_distinct(list(line_no))) AS lines FROM t GROUP BY word, file_name
"""


def run_text_index_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return text_index_job(read_line_table(spark, folder, "text_lines"), out or new_folder(spark, "text-index"))
