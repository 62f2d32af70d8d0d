"""Postal-code questions: mean age per zip, the youngest zips, users per zip and age band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import bottom_k, current_rows, mean_by
from marquee.sources.tables import read_table


def avg_age_by_zip(users: DataFrame) -> DataFrame:
    """Mean age per zip over every row (a user on two rows counts twice). Zips compare
    exactly as text; null zips are left out; a zip with only null ages has a null mean."""
    return mean_by(users.where(F.col("zip").isNotNull()), "zip", "age", "avg_age")


AVG_AGE_BY_ZIP_SQL = """
SELECT zip, avg(CAST(age AS DOUBLE)) AS avg_age FROM raters WHERE zip IS NOT NULL GROUP BY zip
"""


def youngest_zips(users: DataFrame, k: int = 105, descending: bool = True) -> DataFrame:
    """The k zips with the lowest mean age (ties at the cut keep the smaller zip), with a
    1-based report position: highest mean first when `descending`, else lowest first;
    equal means list the smaller zip first."""
    means = avg_age_by_zip(users).where(F.col("avg_age").isNotNull())
    order = [F.col("avg_age").asc(), F.col("zip").asc()]
    report = [F.col("avg_age").desc(), F.col("zip").asc()] if descending else order
    return bottom_k(means, order, k, "position", report).select("zip", "avg_age", "position")


YOUNGEST_ZIPS_SQL = """
WITH m AS (SELECT zip, avg(CAST(age AS DOUBLE)) AS avg_age FROM raters
           WHERE zip IS NOT NULL AND age IS NOT NULL GROUP BY zip),
c AS (SELECT * FROM m ORDER BY avg_age, zip LIMIT 105)
SELECT zip, avg_age, CAST(row_number() OVER (ORDER BY avg_age DESC, zip) AS INTEGER) AS position FROM c
"""

YOUNGEST_ZIPS_ASCENDING_SQL = """
WITH m AS (SELECT zip, avg(CAST(age AS DOUBLE)) AS avg_age FROM raters
           WHERE zip IS NOT NULL AND age IS NOT NULL GROUP BY zip),
c AS (SELECT * FROM m ORDER BY avg_age, zip LIMIT 10)
SELECT zip, avg_age, CAST(row_number() OVER (ORDER BY avg_age, zip) AS INTEGER) AS position FROM c
"""


def zip_age_band_counts(users: DataFrame) -> DataFrame:
    """Current users per (zip, age); null zip or age form their own groups."""
    cur = current_rows(users, "user_id", "line_no", ["zip", "age"])
    return cur.groupBy("zip", "age").agg(F.count(F.lit(1)).alias("n_users"))


ZIP_AGE_BAND_COUNTS_SQL = """
WITH u AS (SELECT zip, age FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM raters
) WHERE rn = 1)
SELECT zip, age, count(*) AS n_users FROM u GROUP BY zip, age
"""


def approx_age_quantiles_by_zip(users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zip: exact row count and approximate quartiles of age, each a stored age whose
    rank error is at most 1/accuracy of the zip's rows (Greenwald-Khanna summaries merged
    across tasks by `percentile_approx`)."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        users.where(F.col("zip").isNotNull() & F.col("age").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("n_users"), q.alias("_q"))
        .select(
            "zip",
            "n_users",
            F.col("_q")[0].cast("int").alias("q25"),
            F.col("_q")[1].cast("int").alias("q50"),
            F.col("_q")[2].cast("int").alias("q75"),
        )
    )


def run_avg_age_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return avg_age_by_zip(read_table(spark, folder, "raters"))


def run_youngest_zips(spark: SparkSession, folder: str, k: int = 105) -> DataFrame:
    return youngest_zips(read_table(spark, folder, "raters"), k, descending=True)


def run_youngest_zips_ascending(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return youngest_zips(read_table(spark, folder, "raters"), k, descending=False)


def run_zip_age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return zip_age_band_counts(read_table(spark, folder, "raters"))


def run_approx_age_quantiles_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return approx_age_quantiles_by_zip(read_table(spark, folder, "raters"))
