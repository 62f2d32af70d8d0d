"""Streaming word counts over landed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import tokens
from marquee.sources.tables import read_table_stream
from marquee.streaming.common import StreamFolders, read_state, run_until_caught_up, start_update_log

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def stream_word_count(spark: SparkSession, lines: DataFrame, folders: StreamFolders) -> DataFrame:
    """Occurrences of every token over the lines landed so far."""
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    run_until_caught_up(start_update_log(counts, folders))
    return read_state(spark, folders, ["word"], WORD_COUNTS)


def run_stream_word_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    folders = StreamFolders.under(work) if work else StreamFolders.fresh(spark, "stream-word-count")
    return stream_word_count(spark, read_table_stream(spark, folder, "text_lines"), folders)
