"""Reports by user group: all subtotals by gender, age and genre, and activity by postal area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import genre_list
from marquee.operators import lookup
from marquee.plans.catalog import CURRENT_MOVIES_SQL, GENRES_SQL_EXPR, latest_movies
from marquee.plans.movies import CURRENT_RATERS_SQL
from marquee.plans.raters import latest_raters
from marquee.sources.tables import read_tables


def cohort_rating_cube(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Number and mean of ratings by the user's gender and age and the movie's genre, with every subtotal.

    all_genders, all_ages and all_genres say whether a row sums over that attribute, which is then null; a null
    without its flag is a value like others. A rating counts once for each genre of its movie, but once in a row
    over all genres, also if its movie has none. Users and movies count as in their current rows; ratings
    that name a missing one are left out.

    Ratings are reduced to (gender, age, movie) groups before they meet the genres. Subtotals are then taken from
    groups, never from ratings.
    """
    users = latest_raters(raters, ["gender", "age"])
    sums = lambda: (F.sum("n").alias("n"), F.sum("s").alias("s"))
    per_movie = (
        lookup(ratings, users, "user_id", "inner")
        .groupBy("gender", "age", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
        .join(latest_movies(movies, ["genres"]), "movie_id")
    )
    over_all = per_movie.groupBy("gender", "age").agg(*sums()).withColumn("genre", F.lit(None).cast("string"))
    by_genre = per_movie.withColumn("genre", F.explode(genre_list("genres"))).groupBy("gender", "age", "genre").agg(*sums())
    parts = over_all.withColumn("all_genres", F.lit(True)).unionByName(by_genre.withColumn("all_genres", F.lit(False)))
    kept = ["all_genres", "genre"]
    subtotals = parts.groupingSets([kept + own for own in ([], ["gender"], ["age"], ["gender", "age"])], *kept, "gender", "age")
    return subtotals.agg(
        F.grouping("gender").cast("boolean").alias("all_genders"), F.grouping("age").cast("boolean").alias("all_ages"), *sums()
    ).select(
        "all_genders", "all_ages", "all_genres", "gender", "age", "genre",
        F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"),
    )


COHORT_RATING_CUBE_SQL = f"""
WITH r AS (SELECT u.gender, u.age, {GENRES_SQL_EXPR} AS genres, rating
           FROM ratings JOIN {CURRENT_RATERS_SQL} u USING (user_id) JOIN {CURRENT_MOVIES_SQL} m USING (movie_id)),
g AS (SELECT gender, age, unnest(genres) AS genre, rating FROM r)
SELECT grouping(gender) = 1 AS all_genders, grouping(age) = 1 AS all_ages, false AS all_genres, gender, age, genre,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM g GROUP BY GROUPING SETS ((gender, age, genre), (gender, genre), (age, genre), (genre))
UNION ALL
SELECT grouping(gender) = 1, grouping(age) = 1, true, gender, age, NULL, count(*), avg(rating)
FROM r GROUP BY GROUPING SETS ((gender, age), (gender), (age), ()) HAVING count(*) > 0
"""


def zip_prefix_activity(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Ratings and users with ratings per zip_prefix, the first three digits of the current postal code after any
    leading spaces. Users whose code doesn't begin so are left out."""
    prefix = F.regexp_extract("zip", "^ *([0-9]{3})", 1)
    areas = latest_raters(raters, ["zip"]).select("user_id", prefix.alias("zip_prefix")).where("zip_prefix != ''")
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.join(areas, "user_id").groupBy("zip_prefix").agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_raters"))


ZIP_PREFIX_ACTIVITY_SQL = f"""
SELECT regexp_extract(zip, '^ *([0-9]{{3}})', 1) AS zip_prefix, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
FROM ratings JOIN {CURRENT_RATERS_SQL} u USING (user_id) WHERE regexp_matches(zip, '^ *[0-9]{{3}}') GROUP BY 1
"""


def run_cohort_rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_rating_cube(*read_tables(spark, folder, "ratings", "raters", "movies"))


def run_zip_prefix_activity(spark: SparkSession, folder: str) -> DataFrame:
    return zip_prefix_activity(*read_tables(spark, folder, "ratings", "raters"))
