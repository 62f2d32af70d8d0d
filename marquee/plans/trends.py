"""How ratings change over time: returning users, ratings beside earlier ones, and a film's age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import day_of
from marquee.operators import lookup
from marquee.plans.catalog import CURRENT_MOVIES_SQL, latest_movies
from marquee.sources.tables import read_table, read_tables


def _month_name(month: Column) -> Column:
    """'YYYY-MM' of a month counted from year 0."""
    return F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in each month, how many rated again in each later one.

    Columns: first_month ('YYYY-MM', UTC), months_later (0 for the first month itself), n_started and n_active.
    Ratings without a time are left out. A user's ratings are reduced to the months in which they were active
    before anything else, so very active users weigh no more than others.
    """
    day = day_of("ts")
    active = ratings.where("ts IS NOT NULL").select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    # A window holds a user's active months, or the rows of a first month.
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("n_active"))
    started = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return counts.select(_month_name(F.col("first")).alias("first_month"), "months_later", started.alias("n_started"), "n_active")


RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts * 1000000)) AS month FROM ratings WHERE ts IS NOT NULL),
f AS (SELECT user_id, min(month) AS first FROM m GROUP BY user_id),
s AS (SELECT first, count(*) AS n_started FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS first_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_later,
       n_started, count(*) AS n_active
FROM m JOIN f USING (user_id) JOIN s USING (first) GROUP BY first, month, n_started
"""


def rating_vs_earlier_mean(ratings: DataFrame) -> DataFrame:
    """Each ratings row with the number (n_earlier) and mean (earlier_mean) of its movie's ratings on earlier UTC days.

    Ratings without a time count for no other and have neither value. Ratings are added up per movie and day; only these
    sums are put in order. Each rating then looks up its movie's day, so a popular movie's ratings stay
    spread over many tasks.
    """
    dated = ratings.withColumn("_day", day_of("ts"))
    daily = dated.where("_day IS NOT NULL").groupBy("movie_id", "_day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    earlier = Window.partitionBy("movie_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    upto = daily.select("movie_id", "_day", n.alias("n_earlier"), (F.sum("s").over(earlier) / F.sum("n").over(earlier)).alias("earlier_mean"))
    return lookup(dated, upto, ["movie_id", "_day"]).select("user_id", "movie_id", "rating", "ts", "n_earlier", "earlier_mean")


RATING_VS_EARLIER_MEAN_SQL = """
WITH d AS (SELECT movie_id, ts // 86400 AS day, count(*) AS n, sum(rating) AS s FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2),
e AS (SELECT a.movie_id, a.day, coalesce(sum(b.n), 0)::BIGINT AS n_earlier, sum(b.s) / sum(b.n) AS earlier_mean
      FROM d a LEFT JOIN d b ON b.movie_id = a.movie_id AND b.day < a.day GROUP BY 1, 2)
SELECT user_id, r.movie_id, rating, ts, n_earlier, earlier_mean
FROM ratings r LEFT JOIN e ON e.movie_id = r.movie_id AND e.day = r.ts // 86400
"""


def ratings_by_film_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, rated movies and mean rating per film_age, the UTC year of the rating minus the release year.

    The release year is the four digits in parentheses that end the current title; other movies, and ratings without
    a time, are left out. Ratings before the release count with a negative age.
    """
    yearly = (
        ratings.where("ts IS NOT NULL")
        .groupBy("movie_id", F.year(day_of("ts")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    released = latest_movies(movies, ["title"]).select("movie_id", F.regexp_extract("title", r"\(([0-9]{4})\)\z", 1).alias("released"))
    known = released.where("released != ''").withColumn("released", F.col("released").cast("int"))
    return yearly.join(known, "movie_id").groupBy((F.col("year") - F.col("released")).alias("film_age")).agg(
        F.sum("n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


RATINGS_BY_FILM_AGE_SQL = f"""
WITH m AS (SELECT movie_id, TRY_CAST(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) AS released FROM {CURRENT_MOVIES_SQL})
SELECT CAST(year(make_timestamp(ts * 1000000)) - released AS INTEGER) AS film_age, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM ratings JOIN m USING (movie_id) WHERE ts IS NOT NULL AND released IS NOT NULL GROUP BY 1
"""


def run_rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    return rater_retention(read_table(spark, folder, "ratings"))


def run_rating_vs_earlier_mean(spark: SparkSession, folder: str) -> DataFrame:
    return rating_vs_earlier_mean(read_table(spark, folder, "ratings"))


def run_ratings_by_film_age(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_by_film_age(*read_tables(spark, folder, "ratings", "movies"))
