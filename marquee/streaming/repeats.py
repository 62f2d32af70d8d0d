"""The ratings stream without its exact repeats.

What was passed on before is also the memory that new ratings are compared with, so it is stored once. A small
index names the batches that still hold recent ratings; older ones are neither read nor listed again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table_stream
from marquee.streaming.common import StreamFolders, finished_batches, read_batches, run_until_caught_up, write_batch_once

COLUMNS = ["user_id", "movie_id", "rating", "ts"]
DAY = 86400
_INDEX = "batch long, newest long"


def _recent(spark: SparkSession, folders: StreamFolders, batch_id: int, delay: int) -> tuple[dict[int, int], int | None]:
    """The batches before `batch_id` that hold recent ratings, with the newest time in each, and the
    time from which ratings are recent."""
    indexes = {b: path for b, path in finished_batches(spark, folders.snapshots).items() if b < batch_id}
    if not indexes:
        return {}, None
    newest = dict(map(tuple, spark.read.schema(_INDEX).parquet(indexes[max(indexes)]).collect()))
    return newest, max(newest.values()) - delay if newest else None


def _pass_on(folders: StreamFolders, delay: int) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest, since = _recent(spark, folders, batch_id, delay)
        log = finished_batches(spark, folders.log)
        if batch_id not in log:
            new = batch.select(*COLUMNS).dropDuplicates()
            if newest:
                known = spark.read.parquet(*(log[b] for b in newest)).where(F.col("ts") >= since)
                new = new.join(known, COLUMNS, "left_anti")
            write_batch_once(new, folders.log, batch_id)
        # A stop between the two writes is made good here when the batch is replayed.
        latest = spark.read.parquet(finished_batches(spark, folders.log)[batch_id]).agg(F.max("ts")).first()[0]
        if latest is not None:
            newest[batch_id] = latest
        still = [(b, t) for b, t in newest.items() if t >= max(newest.values()) - delay]
        write_batch_once(spark.createDataFrame(still, _INDEX).coalesce(1), folders.snapshots, batch_id)

    return write


def stream_first_ratings(
    spark: SparkSession, ratings: DataFrame, folders: StreamFolders, delay: int = 30 * DAY, available_now: bool = True
) -> DataFrame:
    """Pass on each rating unless an equal one came before; returns all passed on so far.

    Ratings are equal if all four columns are. A rating is recent if its time is at most `delay` seconds before the
    latest time seen. Recent ratings are passed on once. Older ones and those without a time always come through, late
    as they may be, but may come again if they are repeated in a later batch.

    Progress is kept in the query's checkpoint. A batch that is replayed after a stop adds nothing twice.
    """
    writer = ratings.writeStream.foreachBatch(_pass_on(folders, delay)).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    run_until_caught_up(writer.start())
    return first_ratings(spark, folders)


def first_ratings(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The ratings passed on so far."""
    found = read_batches(spark, folders.log)
    if found is None:
        return spark.createDataFrame([], "user_id long, movie_id long, rating double, ts long")
    return found.select(*COLUMNS)


# As long as all ratings arrive in one batch, no repeat comes through.
STREAM_FIRST_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"


def run_stream_first_ratings(spark: SparkSession, folder: str, work: str | None = None, delay: int = 30 * DAY) -> DataFrame:
    folders = StreamFolders.under(work) if work else StreamFolders.fresh(spark, "first-ratings")
    return stream_first_ratings(spark, read_table_stream(spark, folder, "ratings"), folders, delay)
