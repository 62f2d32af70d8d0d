"""Approximate answers with stated error bounds: sketches and sampling.

Each estimate is built from mergeable summaries (HyperLogLog++ registers, Greenwald-Khanna
quantile summaries) that every task fills for its own rows and the shuffle merges, so the
memory per group is fixed by the accuracy, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import genre_list
from marquee.operators import lookup
from marquee.plans.catalog import latest_movies
from marquee.sources.tables import read_table


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per movie id in ratings, an estimate of its distinct users.

    Uses DataSketches HLL sketches with 2^lg_k buckets (relative standard error about
    1.04 / sqrt(2^lg_k), 1.6% at the default). A sketch starts as a short list of hashed
    users and only grows to its full bucket array for movies with many raters, so the
    partial aggregation stays small even with very many movies per task.
    """
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_raters_est")
    )


def approx_median_rating_per_genre(
    ratings: DataFrame, movies: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per genre of the current catalogue: the exact number of ratings (each rating counts
    once per genre of its movie) and an approximate median rating whose rank error is at
    most 1/accuracy of that number."""
    genres = latest_movies(movies, ["genres"]).select("movie_id", genre_list("genres").alias("_genres"))
    return (
        lookup(ratings.select("movie_id", "rating"), genres, "movie_id", "inner")
        .select(F.explode("_genres").alias("genre"), "rating")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median_est"),
        )
    )


def sampled_rating_mean(ratings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """One row: the number of rows kept by independent Bernoulli sampling with probability
    `fraction`, and their mean rating. `ratings` is read from files: a row's file name, its
    place in the file and the seed decide, so the sample doesn't depend on how the files are
    split into partitions."""
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    drawn = F.pmod(place, F.lit(1 << 52)) < int(fraction * (1 << 52))
    return ratings.where(drawn).agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg("rating").alias("mean_rating")
    )


def run_approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters_per_movie(read_table(spark, folder, "ratings"))


def run_approx_median_rating_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_rating_per_genre(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def run_sampled_rating_mean(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return sampled_rating_mean(read_table(spark, folder, "ratings"), fraction, seed)
