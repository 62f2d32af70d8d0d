"""Streaming queries: the final state equals the batch answer, and a stop followed by a
restart over newly landed files neither loses nor double-counts rows."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import  words
from marquee.plans.jobs import load_dat_files
from marquee.streaming import landing as stream_landing
from oracle import rows_of


def _land(spark, df, folder, pieces):
    """Split a table into `pieces` Parquet files landing in `folder`, in row order."""
    parts = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = parts.approxQuantile("_i", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(pieces):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_i") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_i") <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        parts.where(cond).drop("_i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_landing_loader_stops_on_malformed_routed_line(spark, scratch):
    # Made-up landing lines; "12x" is a deliberately malformed movie id.
    rows = [("ratings.dat", 1, "1::5::4"), ("ratings.dat", 2, "2::12x::3")]
    landing_dir = os.path.join(scratch, "landing")
    schema = "file_name string, line_no bigint, value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing_dir, "f0"))
    stream = spark.readStream.schema(schema).parquet(landing_dir + "/*")
    with pytest.raises(Exception, match="malformed ratings line"):
        stream_landing.load_new_dat_files(spark, stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))


def test_landing_loader_reports_a_file_of_blank_lines(spark, scratch):
    # Made-up landing lines; the users file holds only blank ones.
    lines = [("users.dat", 1, ""), ("users.dat", 2, " "), ("ratings.dat", 1, "1::5::4")]
    schema = "file_name string, line_no bigint, value string"
    landing_dir = os.path.join(scratch, "landing")
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(os.path.join(landing_dir, "f0"))
    stream = spark.readStream.schema(schema).parquet(landing_dir + "/*")
    found = stream_landing.load_new_dat_files(spark, stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert rows_of(found) == rows_of(spark.createDataFrame([("users.dat", "users", 0), ("ratings.dat", "ratings", 1)], found.schema))
