"""Loading landing files as they arrive, each exactly once, across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import landing
from marquee.sources.tables import read_table_stream
from marquee.streaming.common import StreamFolders, read_batches, run_until_caught_up, write_batch_once

KINDS = ("users", "movies", "ratings")


def _load_batch(out: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for kind in KINDS:
                rows = landing.parse(batch, kind).drop("file_name", "line_no")
                write_batch_once(rows, f"{out}/{kind}", batch_id)
            report = (
                batch.select("file_name", landing.kind_of("file_name").alias("kind"), "value")
                .where(F.col("kind").isNotNull())
                .groupBy("file_name", "kind")
                .agg(F.count_if(~landing.is_blank("value")).alias("n_rows"))
            )
            write_batch_once(report, f"{out}/files", batch_id)
        finally:
            batch.unpersist()

    return load


def load_new_dat_files(
    spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Append the typed users, movies and ratings rows of newly landed line files to
    `out/<kind>/`, and record rows loaded per file in `out/files/`.

    The file source's checkpoint remembers which files were read, and each micro-batch's
    rows count once, so a restart neither reloads nor skips a file. Read the typed rows with
    `read_batches(spark, f"{out}/<kind>")`, which leaves out unfinished writes. A malformed needed field stops the query before its batch commits.
    Returns rows loaded per routed file so far.
    """
    writer = lines.writeStream.foreachBatch(_load_batch(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    run_until_caught_up(writer.start())
    return loaded_files(spark, out)


def loaded_files(spark: SparkSession, out: str) -> DataFrame:
    files = read_batches(spark, f"{out}/files")
    if files is None:
        return spark.createDataFrame([], "file_name string, kind string, n_rows bigint")
    return files.groupBy("file_name", "kind").agg(F.sum("n_rows").alias("n_rows"))


def run_load_new_dat_files(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    folders = StreamFolders.under(work) if work else StreamFolders.fresh(spark, "landing-loader")
    lines = read_table_stream(spark, folder, "landing_lines")
    return load_new_dat_files(spark, lines, folders.log, folders.checkpoint)


LOAD_NEW_DAT_FILES_SQL = """
SELECT file_name, kind, count(*) FILTER (NOT regexp_matches(value, '^[ \\t]*$')) AS n_rows
FROM (SELECT *, CASE WHEN contains(file_name, 'users.dat') THEN 'users'
       WHEN contains(file_name, 'movies.dat') THEN 'movies'
       WHEN contains(file_name, 'ratings.dat') THEN 'ratings' END AS kind FROM landing_lines)
WHERE kind IS NOT NULL GROUP BY file_name, kind
"""
