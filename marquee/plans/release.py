"""Preparing ratings for publication so that nobody can be singled out by gender, age and area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import restrict_to
from marquee.plans.movies import CURRENT_RATERS_SQL
from marquee.plans.raters import latest_raters
from marquee.session import new_folder, stored
from marquee.sources.paths import require_absent
from marquee.sources.tables import read_tables

GROUP = ["gender", "age"]


def _join(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """A join in which null equals null; the right side's keys don't come along."""
    right = right.select([F.col(c).alias(f"_{c}" if c in on else c) for c in right.columns])
    joined = left.join(right, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]), how)
    return joined.drop(*[f"_{c}" for c in on])


def published_areas(users: DataFrame, k: int) -> DataFrame:
    """The area to publish for each gender, age and zip: the zip itself, else its first three characters and '*', else '*',
    whichever at least `k` users share who have no finer one. Combinations without an area are left out.

    The decisions only need the number of users of each combination, so users aren't moved for them.
    """
    left = stored(users.groupBy(*GROUP, "zip").agg(F.count(F.lit(1)).alias("n")), "combinations")
    found = []
    for area in (F.col("zip"), F.concat(F.substring("zip", 1, 3), F.lit("*")), F.lit("*")):
        named = left.withColumn("area", area)
        enough = named.where("area IS NOT NULL").groupBy(*GROUP, "area").agg(F.sum("n").alias("_n")).where(F.col("_n") >= k)
        enough = enough.drop("_n")
        found.append(_join(named, enough, [*GROUP, "area"], "left_semi").drop("n"))
        left = _join(named, enough, [*GROUP, "area"], "left_anti").drop("area")
    return reduce(DataFrame.unionByName, found)


def ratings_release_job(raters: DataFrame, ratings: DataFrame, out: str, k: int = 5) -> DataFrame:
    """Write the users and ratings that may be published, so that at least `k` users share each published
    combination of gender, age and area.

    `out/users` has user_id, gender, age and area (see `published_areas`), from each user's current row. Values are
    compared as stored, nulls equal to nulls. Users without an area are withheld. `out/ratings` has all
    ratings of the published users, unchanged. Returns the users.
    """
    spark = raters.sparkSession
    require_absent(spark, out)
    users = latest_raters(raters, [*GROUP, "zip"])
    released = _join(users, published_areas(users, k).hint("rebalance"), [*GROUP, "zip"], "inner")
    released.select("user_id", *GROUP, "area").write.parquet(f"{out}/users")
    released = spark.read.parquet(f"{out}/users")
    restrict_to(ratings, released, "user_id").write.parquet(f"{out}/ratings")
    return released


RATINGS_RELEASE_JOB_SQL = f"""
WITH u AS (SELECT user_id, gender, age, zip, count(*) OVER (PARTITION BY gender, age, zip) >= 5 AND zip IS NOT NULL AS fine FROM {CURRENT_RATERS_SQL}),
v AS (SELECT *, substr(zip, 1, 3) || '*' AS part, zip IS NOT NULL AND NOT fine
      AND count(*) FILTER (NOT fine) OVER (PARTITION BY gender, age, substr(zip, 1, 3)) >= 5 AS coarse FROM u),
w AS (SELECT *, count(*) FILTER (NOT fine AND NOT coarse) OVER (PARTITION BY gender, age) >= 5 AS any_area FROM v)
SELECT user_id, gender, age, CASE WHEN fine THEN zip WHEN coarse THEN part ELSE '*' END AS area
FROM w WHERE fine OR coarse OR any_area
"""


def run_ratings_release_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 5) -> DataFrame:
    return ratings_release_job(*read_tables(spark, folder, "raters", "ratings"), out or new_folder(spark, "release"), k)
