"""Parquet tables of a data folder: `raters`, `movies`, `ratings`, `text_lines`,
`landing_lines`, each stored as `<folder>/<name>.parquet` (a file or a folder of parts).

Reads are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.paths import is_file

TABLE_NAMES = ("raters", "movies", "ratings", "text_lines", "landing_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The table as a file stream: every Parquet file that lands is read once, in order.

    A table stored as a single file is streamed from its parent folder through a file-name
    filter, since a file stream watches folders.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path)
        )
    return reader.parquet(path)
