"""Streaming queries over several batches with a stop after each, as more files land."""

import os
import shutil

import pytest

from marquee.plans import  words
from marquee.streaming import repeats
from oracle import assert_same, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_first_ratings_in_one_batch(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = repeats.run_stream_first_ratings(spark, folder)
    assert_same(found, folder, repeats.STREAM_FIRST_RATINGS_SQL)
    assert rows_of(found) == rows_of(spark.read.parquet(f"{folder}/ratings.parquet").distinct())
