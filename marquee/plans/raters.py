"""Questions about raters: activity, current profiles, the most active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import day_of
from marquee.operators import count_by, current_rows, expand_counts_list, restrict_to, top_k_with_ties
from marquee.sources.tables import read_table

USER_COLUMNS = ["gender", "age", "occupation", "zip"]


def active_raters(ratings: DataFrame, n: int = 50) -> DataFrame:
    """Users with strictly more than n ratings rows (repeats, null ts and unknown users all
    count). The count is a two-phase aggregation, so a very heavy user is pre-counted in
    every task before the shuffle."""
    return count_by(ratings, "user_id", "n_ratings").where(F.col("n_ratings") > n)


ACTIVE_RATERS_SQL = """
SELECT user_id, count(*) AS n_ratings
FROM ratings GROUP BY user_id HAVING count(*) > 50
"""


def latest_raters(raters: DataFrame, cols: Sequence[str] = tuple(USER_COLUMNS)) -> DataFrame:
    """One current row per user: `cols` of the row with the largest line_no, nulls
    included. Ask only for the columns needed: they travel through the reduction whole."""
    return current_rows(raters, "user_id", "line_no", list(cols))


LATEST_RATERS_SQL = """
SELECT user_id, gender, age, occupation, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1
"""


def top_raters(ratings: DataFrame, raters: DataFrame, k: int = 10) -> DataFrame:
    """Users with rank <= k by ratings count (ties at the cut kept), with the age and gender
    of their current raters row (null when they have none).

    Counting comes first; only the few winners are looked up, and only their raters rows
    are reduced to current rows, so neither table is joined in full.
    """
    # The explicit not-null filter (a join would infer it on one use only) keeps every use
    # of the counts the same plan, so Spark computes them once and reuses the exchange.
    counts = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    winners = top_k_with_ties(counts, "n_ratings", k).select("user_id", "n_ratings")
    profile = current_rows(
        restrict_to(raters, winners, "user_id"), "user_id", "line_no", ["age", "gender"]
    )
    return winners.join(profile, "user_id", "left").select("user_id", "age", "gender", "n_ratings")


TOP_RATERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id),
r AS (SELECT user_id, n_ratings, rank() OVER (ORDER BY n_ratings DESC) AS rk FROM c),
u AS (SELECT user_id, age, gender FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1)
SELECT r.user_id, u.age, u.gender, r.n_ratings FROM r LEFT JOIN u USING (user_id) WHERE rk <= 10
"""


def movies_rated_per_user(ratings: DataFrame) -> DataFrame:
    """Per user, the ascending list of rated movie ids, one element per ratings row."""
    return expand_counts_list(ratings, "user_id", "movie_id", "movie_ids")


MOVIES_RATED_PER_USER_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids FROM ratings GROUP BY user_id
"""


def rater_profiles(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last non-null ts.

    The distinct-movie count is taken over (user, movie) pairs reduced first, so the
    heavy user's rows are collapsed in every task before they are shuffled.
    """
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


RATER_PROFILES_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC calendar month of ts; null ts form one null month."""
    # Group on an integer month number and format only the per-month rows.
    day = day_of("ts")
    per_user = ratings.groupBy((F.year(day) * 100 + F.month(day)).alias("_ym"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("_ym").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_raters")
    ).select(
        F.when(
            F.col("_ym").isNotNull(),
            F.format_string("%04d-%02d", (F.col("_ym") / 100).cast("int"), F.col("_ym") % 100),
        ).alias("month"),
        "n_ratings",
        "n_raters",
    )


MONTHLY_RATING_COUNTS_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
FROM ratings GROUP BY 1
"""


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value."""
    return count_by(ratings, "rating", "n")


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def zip_rating_activity(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Per zip of the rater's current row: ratings, distinct raters and mean rating.

    Ratings are reduced to one row per user before the join, so the join moves one row
    per user, not per rating, and the heavy user is no longer skewed.
    """
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    zips = latest_raters(raters, ["zip"]).where(F.col("zip").isNotNull())
    return (
        per_user.join(zips, "user_id")
        .groupBy("zip")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_raters"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


ZIP_RATING_ACTIVITY_SQL = """
WITH u AS (SELECT user_id, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1)
SELECT u.zip, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_raters, avg(rating) AS avg_rating
FROM ratings r JOIN u USING (user_id) WHERE u.zip IS NOT NULL GROUP BY u.zip
"""


def run_active_raters(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return active_raters(read_table(spark, folder, "ratings"), n)


def run_latest_raters(spark: SparkSession, folder: str) -> DataFrame:
    return latest_raters(read_table(spark, folder, "raters"))


def run_top_raters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_raters(read_table(spark, folder, "ratings"), read_table(spark, folder, "raters"), k)


def run_movies_rated_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return movies_rated_per_user(read_table(spark, folder, "ratings"))


def run_rater_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return rater_profiles(read_table(spark, folder, "ratings"))


def run_monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_rating_counts(read_table(spark, folder, "ratings"))


def run_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(read_table(spark, folder, "ratings"))


def run_zip_rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    return zip_rating_activity(read_table(spark, folder, "ratings"), read_table(spark, folder, "raters"))


SESSION_GAP_SECONDS = 1800


def rater_sessions(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's ratings (non-null ts) split into activity sessions at gaps of more than
    `gap` seconds; equal times share a session. One row per session: user_id,
    session_start, session_end (UTC timestamps) and n_ratings, repeats included."""
    from marquee.operators.sessions import sessions

    return sessions(ratings, "user_id", "ts", gap).withColumnRenamed("n_events", "n_ratings")


RATER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, ts, count(*) AS c FROM ratings WHERE ts IS NOT NULL GROUP BY user_id, ts),
s AS (SELECT user_id, ts, c, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800
                                  THEN 0 ELSE 1 END AS new FROM r),
n AS (SELECT user_id, ts, c, sum(new) OVER (PARTITION BY user_id ORDER BY ts
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end, sum(c) AS n_ratings
FROM n GROUP BY user_id, sid
"""


def run_rater_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return rater_sessions(read_table(spark, folder, "ratings"))
