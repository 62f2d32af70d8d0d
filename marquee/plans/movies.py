"""Rating questions about movies and genres: bands, statistics, rankings, cohorts.

A recurring pattern: ratings are reduced to one row per movie (or per user and movie)
before they meet the catalogue, so the joins move per-movie rows rather than every rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import element_contains_any, genre_list
from marquee.operators import current_rows, lookup, restrict_to, top_k_with_ties
from marquee.plans.catalog import CURRENT_MOVIES_SQL, GENRES_SQL_EXPR, latest_movies
from marquee.plans.raters import latest_raters
from marquee.sources.tables import read_table

CURRENT_RATERS_SQL = """(SELECT user_id, gender, age, occupation, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1)"""


def _cohort(raters: DataFrame, gender: str) -> DataFrame:
    """User ids with at least one raters row whose gender equals `gender` exactly."""
    return raters.where(F.col("gender") == gender).select("user_id")


def _tagged_movies(movies: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Movies rows having a '|'-element that contains one of the tags."""
    return movies.where(element_contains_any("genres", list(tags)))


def movies_in_rating_band(
    ratings: DataFrame,
    raters: DataFrame,
    movies: DataFrame,
    gender: str = "M",
    tags: Sequence[str] = ("Action", "Drama"),
    low: float = 4.4,
    high: float = 4.7,
) -> DataFrame:
    """Tagged movies whose mean rating by the gender cohort lies in [low, high] (unrounded).

    Ratings are cut to cohort users with a semi join and averaged per movie. Only these means, one
    for each movie however popular, meet the current candidate rows (largest line_no among tagged
    rows) with title and genres.
    """
    candidates = current_rows(_tagged_movies(movies, tags), "movie_id", "line_no", ["title", "genres"])
    means = restrict_to(ratings, _cohort(raters, gender), "user_id").groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    return (
        means.where(F.col("avg_rating").between(low, high))
        .join(candidates, "movie_id")
        .select("movie_id", "title", "genres", "avg_rating")
    )


MOVIES_IN_RATING_BAND_SQL = """
WITH c AS (SELECT DISTINCT user_id FROM raters WHERE gender = 'M'),
m AS (SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM movies
  WHERE contains(genres, 'Action') OR contains(genres, 'Drama')) WHERE rn = 1),
a AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
      WHERE user_id IN (SELECT user_id FROM c) GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres, a.avg_rating FROM a JOIN m USING (movie_id)
WHERE a.avg_rating BETWEEN 4.4 AND 4.7
"""


def cohort_genre_ratings(
    ratings: DataFrame,
    raters: DataFrame,
    movies: DataFrame,
    gender: str = "M",
    tags: Sequence[str] = ("Action", "Drama"),
) -> DataFrame:
    """Ratings rows of cohort users on tagged movies (any row of either), repeats kept."""
    out = restrict_to(ratings, _cohort(raters, gender), "user_id")
    out = restrict_to(out, _tagged_movies(movies, tags).select("movie_id"), "movie_id")
    return out.select("user_id", "movie_id", "rating", "ts")


COHORT_GENRE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE user_id IN (SELECT user_id FROM raters WHERE gender = 'M')
  AND movie_id IN (SELECT movie_id FROM movies WHERE contains(genres, 'Action') OR contains(genres, 'Drama'))
"""


def enriched_ratings(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with its user's current gender, age, zip and its movie's current
    title and genres (nulls when missing). Row count equals that of ratings."""
    users = latest_raters(raters, ["gender", "age", "zip"])
    return (
        lookup(lookup(ratings, users, "user_id"), latest_movies(movies), "movie_id")
        .select("user_id", "movie_id", "rating", "ts", "gender", "age", "zip", "title", "genres")
    )


ENRICHED_RATINGS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, u.gender, u.age, u.zip, m.title, m.genres
FROM ratings r LEFT JOIN {CURRENT_RATERS_SQL} u USING (user_id)
LEFT JOIN {CURRENT_MOVIES_SQL} m USING (movie_id)
"""


def _per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum")
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id in ratings: row count, mean, lowest and highest rating."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
"""


def _current_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) from each movie's current row."""
    return latest_movies(movies, ["genres"]).select("movie_id", F.explode(genre_list("genres")).alias("genre"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre of the current catalogue: ratings, rated movies and mean rating. Each
    rating counts once for every genre of its movie."""
    return (
        _per_movie(ratings)
        .join(_current_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            (F.sum("_sum") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )


GENRE_RATING_STATS_SQL = f"""
WITH g AS (SELECT movie_id, unnest({GENRES_SQL_EXPR}) AS genre FROM {CURRENT_MOVIES_SQL})
SELECT genre, count(*) AS n_ratings, count(DISTINCT r.movie_id) AS n_movies, avg(rating) AS avg_rating
FROM ratings r JOIN g USING (movie_id) GROUP BY genre
"""


def cohort_genre_means(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per (gender, age, genre), with gender and age from the user's
    current row as stored. Ratings whose user or movie has no current row are left out.

    Ratings are first reduced to (gender, age, movie) groups, which are few, and only
    those meet the genre lists.
    """
    users = latest_raters(raters, ["gender", "age"])
    per_group_movie = (
        lookup(ratings, users, "user_id", "inner")
        .groupBy("gender", "age", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    return (
        per_group_movie.join(_current_genres(movies), "movie_id")
        .groupBy("gender", "age", "genre")
        .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


COHORT_GENRE_MEANS_SQL = f"""
WITH g AS (SELECT movie_id, unnest({GENRES_SQL_EXPR}) AS genre FROM {CURRENT_MOVIES_SQL})
SELECT u.gender, u.age, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN {CURRENT_RATERS_SQL} u USING (user_id) JOIN g USING (movie_id)
GROUP BY u.gender, u.age, g.genre
"""


def _with_titles(winners: DataFrame, movies: DataFrame) -> DataFrame:
    titles = current_rows(restrict_to(movies, winners, "movie_id"), "movie_id", "line_no", ["title"])
    return winners.join(titles, "movie_id", "left")


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Movies with rank <= k by ratings count (ties kept), with their current title."""
    # Not-null filter: keeps every use of the counts one plan, so the exchange is reused.
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    winners = top_k_with_ties(counts, "n_ratings", k)
    return _with_titles(winners, movies).select("movie_id", "title", "n_ratings", "rank")


MOST_RATED_MOVIES_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_ratings DESC) AS INTEGER) AS rank FROM c)
SELECT r.movie_id, m.title, r.n_ratings, r.rank FROM r LEFT JOIN {CURRENT_MOVIES_SQL} m USING (movie_id)
WHERE r.rank <= 20
"""


def best_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20, m: int = 100) -> DataFrame:
    """Among movies with at least m ratings, those with rank <= k by mean rating (ties
    kept), with their current title."""
    stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n_ratings") >= m)
    )
    winners = top_k_with_ties(stats, "avg_rating", k)
    return _with_titles(winners, movies).select("movie_id", "title", "n_ratings", "avg_rating", "rank")


BEST_RATED_MOVIES_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
           GROUP BY movie_id HAVING count(*) >= 100),
r AS (SELECT *, CAST(rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rank FROM c)
SELECT r.movie_id, m.title, r.n_ratings, r.avg_rating, r.rank
FROM r LEFT JOIN {CURRENT_MOVIES_SQL} m USING (movie_id) WHERE r.rank <= 20
"""


def rater_genre_preferences(ratings: DataFrame, movies: DataFrame, m: int = 5) -> DataFrame:
    """Per user, the genre with the highest mean rating among genres rated at least m
    times (ties go to the genre first in code-point order).

    The choice per user is a grouped minimum over (-mean, genre), which Spark reduces
    partially in every task, so a user with very many ratings is never gathered whole.
    """
    # Ratings meet the (small, per-movie) genre table first and are reduced once per
    # (user, genre), partially in every task: a single shuffle.
    per_genre = (
        lookup(ratings.select("user_id", "movie_id", "rating"), _current_genres(movies), "movie_id", "inner")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n_ratings") >= m)
    )
    best = per_genre.groupBy("user_id").agg(
        F.min(
            F.struct(
                (-F.col("avg_rating")).alias("neg_avg"),
                F.col("genre"),
                F.col("n_ratings"),
                F.col("avg_rating"),
            )
        ).alias("b")
    )
    return best.select("user_id", "b.genre", "b.n_ratings", "b.avg_rating")


RATER_GENRE_PREFERENCES_SQL = f"""
WITH g AS (SELECT movie_id, unnest({GENRES_SQL_EXPR}) AS genre FROM {CURRENT_MOVIES_SQL}),
s AS (SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
      FROM ratings r JOIN g USING (movie_id) GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT user_id, genre, n_ratings, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rn FROM s
) WHERE rn = 1
"""


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_movies_in_rating_band(spark: SparkSession, folder: str) -> DataFrame:
    return movies_in_rating_band(*_load(spark, folder, "ratings", "raters", "movies"))


def run_cohort_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_genre_ratings(*_load(spark, folder, "ratings", "raters", "movies"))


def run_enriched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_ratings(*_load(spark, folder, "ratings", "raters", "movies"))


def run_movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_stats(read_table(spark, folder, "ratings"))


def run_genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_stats(*_load(spark, folder, "ratings", "movies"))


def run_cohort_genre_means(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_genre_means(*_load(spark, folder, "ratings", "raters", "movies"))


def run_most_rated_movies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return most_rated_movies(*_load(spark, folder, "ratings", "movies"), k=k)


def run_best_rated_movies(spark: SparkSession, folder: str, k: int = 20, m: int = 100) -> DataFrame:
    return best_rated_movies(*_load(spark, folder, "ratings", "movies"), k=k, m=m)


def run_rater_genre_preferences(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    return rater_genre_preferences(*_load(spark, folder, "ratings", "movies"), m=m)


def movie_pair_co_raters(ratings: DataFrame, min_users: int = 50) -> DataFrame:
    """Unordered pairs of different movies (movie_a < movie_b) rated by at least
    `min_users` of the same users, with the number of shared users.

    Counted as the upper triangle of M^T M for the binary user x movie matrix M, in
    blocks (see `marquee.operators.blocked.co_occurrence_counts`), so a user who rated
    very many movies adds to every pair without any pair list being built per user.
    """
    from marquee.operators.blocked import co_occurrence_counts

    pairs = ratings.select(F.col("user_id").alias("group_id"), F.col("movie_id").alias("item_id"))
    return co_occurrence_counts(pairs, min_users).select(
        F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), F.col("n").alias("n_users")
    )


MOVIE_PAIR_CO_RATERS_SQL = """
WITH p AS (SELECT DISTINCT user_id, movie_id FROM ratings)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_users
FROM p a JOIN p b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 50
"""


def run_movie_pair_co_raters(spark: SparkSession, folder: str, min_users: int = 50) -> DataFrame:
    return movie_pair_co_raters(read_table(spark, folder, "ratings"), min_users)


def gender_rating_gap(
    ratings: DataFrame, raters: DataFrame, movies: DataFrame, min_each: int = 20
) -> DataFrame:
    """Per movie rated at least `min_each` times by users whose current gender is 'M' and
    as often by 'F' users (gender as stored): both means and the gap (M minus F), with the
    movie's current title. One pass: the gender split is a conditional sum inside a single
    per-movie aggregation."""
    users = latest_raters(raters, ["gender"]).where(F.col("gender").isin("M", "F"))
    is_m = F.col("gender") == "M"
    per_movie = (
        lookup(ratings, users, "user_id", "inner")
        .groupBy("movie_id")
        .agg(
            F.count(F.when(is_m, 1)).alias("n_male"),
            F.sum(F.when(is_m, F.col("rating"))).alias("_sm"),
            F.count(F.when(~is_m, 1)).alias("n_female"),
            F.sum(F.when(~is_m, F.col("rating"))).alias("_sf"),
        )
        .where((F.col("n_male") >= min_each) & (F.col("n_female") >= min_each))
        .select(
            "movie_id",
            "n_male",
            (F.col("_sm") / F.col("n_male")).alias("avg_male"),
            "n_female",
            (F.col("_sf") / F.col("n_female")).alias("avg_female"),
        )
        .withColumn("gap", F.col("avg_male") - F.col("avg_female"))
    )
    return per_movie.join(latest_movies(movies, ["title"]), "movie_id", "left").select(
        "movie_id", "title", "n_male", "avg_male", "n_female", "avg_female", "gap"
    )


GENDER_RATING_GAP_SQL = f"""
WITH u AS (SELECT user_id, gender FROM {CURRENT_RATERS_SQL} WHERE gender IN ('M', 'F')),
a AS (SELECT movie_id,
        count(*) FILTER (WHERE gender = 'M') AS n_male, avg(rating) FILTER (WHERE gender = 'M') AS avg_male,
        count(*) FILTER (WHERE gender = 'F') AS n_female, avg(rating) FILTER (WHERE gender = 'F') AS avg_female
      FROM ratings JOIN u USING (user_id) GROUP BY movie_id)
SELECT a.movie_id, m.title, n_male, avg_male, n_female, avg_female, avg_male - avg_female AS gap
FROM a LEFT JOIN {CURRENT_MOVIES_SQL} m USING (movie_id) WHERE n_male >= 20 AND n_female >= 20
"""


def run_gender_rating_gap(spark: SparkSession, folder: str, min_each: int = 20) -> DataFrame:
    return gender_rating_gap(*_load(spark, folder, "ratings", "raters", "movies"), min_each=min_each)
