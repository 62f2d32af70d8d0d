"""Data-quality checks over the typed tables: orphans and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import lookup
from marquee.sources.tables import read_table


def orphan_ratings(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows (repeats kept) whose user is in no raters row or whose movie is in no
    movies row; `missing` says which: 'user', 'movie' or 'both'."""
    users = raters.select("user_id").distinct().withColumn("_has_user", F.lit(True))
    titles = movies.select("movie_id").distinct().withColumn("_has_movie", F.lit(True))
    joined = lookup(lookup(ratings, users, "user_id"), titles, "movie_id")
    no_user = F.col("_has_user").isNull()
    no_movie = F.col("_has_movie").isNull()
    return joined.where(no_user | no_movie).select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        F.when(no_user & no_movie, "both").when(no_user, "user").otherwise("movie").alias("missing"),
    )


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts,
  CASE WHEN u IS NULL AND m IS NULL THEN 'both' WHEN u IS NULL THEN 'user' ELSE 'movie' END AS missing
FROM (SELECT r.*, u.user_id AS u, m.movie_id AS m FROM ratings r
      LEFT JOIN (SELECT DISTINCT user_id FROM raters) u ON r.user_id = u.user_id
      LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON r.movie_id = m.movie_id)
WHERE u IS NULL OR m IS NULL
"""


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Groups of identical ratings rows (null ts equal to null ts) with more than one row."""
    cols = ["user_id", "movie_id", "rating", "ts"]
    return ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


REPEATED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings
GROUP BY ALL HAVING count(*) > 1
"""


def repeated_dimension_keys(raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Ids listed on two or more rows of raters or movies, with the number of rows and of
    distinct versions (all other columns except line_no; nulls equal nulls)."""

    def one(df: DataFrame, source: str, key: str) -> DataFrame:
        others = [c for c in df.columns if c not in (key, "line_no")]
        versions = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_n"))
        return (
            versions.groupBy(key)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(source).alias("source"), F.col(key).alias("id"), "n_rows", "n_versions")
        )

    return one(raters, "raters", "user_id").unionByName(one(movies, "movies", "movie_id"))


REPEATED_DIMENSION_KEYS_SQL = """
SELECT 'raters' AS source, user_id AS id, sum(n) AS n_rows, count(*) AS n_versions FROM (
  SELECT user_id, count(*) AS n FROM raters GROUP BY user_id, gender, age, occupation, zip
) GROUP BY user_id HAVING sum(n) >= 2
UNION ALL
SELECT 'movies', movie_id, sum(n), count(*) FROM (
  SELECT movie_id, count(*) AS n FROM movies GROUP BY movie_id, title, genres
) GROUP BY movie_id HAVING sum(n) >= 2
"""


def run_orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_ratings(*[read_table(spark, folder, n) for n in ("ratings", "raters", "movies")])


def run_repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_ratings(read_table(spark, folder, "ratings"))


def run_repeated_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_dimension_keys(read_table(spark, folder, "raters"), read_table(spark, folder, "movies"))
