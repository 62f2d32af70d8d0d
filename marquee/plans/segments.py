"""Audience segments: users grouped by the genres they rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import lookup
from marquee.operators.clustering import settled_clusters
from marquee.operators.spread import spread
from marquee.plans.catalog import MOVIE_GENRE_PAIRS_SQL, movie_genre_pairs
from marquee.sources.tables import read_tables


def genre_shares(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How each user's ratings divide over genres: user_id, genre, share. A rating counts once for each genre
    of its movie's current row; users without any such rating are left out."""
    n_ratings = ratings.count()
    rated = spread(ratings.select("user_id", "movie_id"), n_ratings, "user_id", "movie_id")
    per_movie = rated.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each movie and genre of a user.
    counted = spread(lookup(per_movie, movie_genre_pairs(movies), "movie_id", "inner"), n_ratings, "user_id")
    per_genre = counted.groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
    # At most one row for each genre in a user's window.
    return per_genre.select("user_id", "genre", (F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))).alias("share"))


GENRE_SHARES_SQL = f"""
WITH g AS ({MOVIE_GENRE_PAIRS_SQL}),
c AS (SELECT user_id, genre, count(*) AS n FROM ratings JOIN g USING (movie_id) GROUP BY user_id, genre)
SELECT user_id, genre, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
"""


def rater_segments(ratings: DataFrame, movies: DataFrame, k: int = 8) -> DataFrame:
    """All users with a rated genre in k segments (user_id, segment from 0) by their genre shares; see
    `settled_clusters`. At most 0.2% of them are nearer to another segment's mean."""
    shares = genre_shares(ratings, movies)
    names = movie_genre_pairs(movies).select("genre").distinct()
    # One row for each genre of the catalogue.
    places = names.withColumn("place", F.row_number().over(Window.orderBy("genre")) - 1)
    placed = lookup(shares, places, "genre", "inner").select(F.col("user_id").alias("id"), "place", "share")
    return settled_clusters(placed, k).toDF("user_id", "segment")


def run_rater_segments(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return rater_segments(*read_tables(spark, folder, "ratings", "movies"), k=k)
