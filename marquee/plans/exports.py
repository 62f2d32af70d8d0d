"""Jobs that bring whole exports into tables: raw folders in any encoding, and every user's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import count_by, lookup
from marquee.operators.versions import value_versions
from marquee.session import new_folder
from marquee.sources import landing
from marquee.sources.paths import require_absent
from marquee.sources.text import read_line_table

USER_VALUES = ["gender", "age", "occupation", "zip"]


def user_history_job(lines: DataFrame, out: str, segment_lines: int = 65536) -> DataFrame:
    """Every user's versions over all users files, old, regular and hand-made ones.

    A file counts if its name contains 'users'. Lines are ordered by file name, then line number; consecutive
    lines of a user with the same values are one version. Lines that can't be read (too few fields, an id or
    age that isn't a fitting whole number) go to `out/quarantine` with the reason; blank ones are skipped. The history
    goes to `out/history`: user_id, version (from 1), the values, the version's first file_name and line_no, is_current.
    """
    spark = lines.sparkSession
    require_absent(spark, out)
    users = lines.where(F.col("file_name").contains("users") & ~landing.is_blank("value"))
    fields = landing.split_fields("value")
    piece = {name: F.get(fields, i) for i, name in enumerate(landing.FIELDS["users"])}
    unfit = F.when(~landing.fits(piece["age"], "int"), F.lit("bad_age"))
    checked = users.withColumn("reason", F.coalesce(landing.failure_reason(F.lit("users"), F.col("value")), unfit))
    checked.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "value").write.parquet(f"{out}/quarantine")
    typed = checked.where("reason IS NULL").select(
        "file_name", "line_no", piece["user_id"].cast("long").alias("user_id"), piece["gender"].alias("gender"),
        piece["age"].cast("int").alias("age"), piece["occupation"].alias("occupation"), piece["zip"].alias("zip"),
    )
    value_versions(typed, "user_id", USER_VALUES, segment_lines=segment_lines).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


USER_HISTORY_JOB_SQL = r"""
WITH f AS (SELECT file_name, line_no, string_split(value, '::') AS p FROM landing_lines
           WHERE contains(file_name, 'users') AND NOT regexp_full_match(value, '[ \t]*')),
u AS (SELECT TRY_CAST(p[1] AS BIGINT) AS user_id, p[2] AS gender, TRY_CAST(p[3] AS INT) AS age, p[4] AS occupation, p[5] AS zip,
             file_name, line_no
      FROM f WHERE len(p) >= 5 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[3], '[0-9]+')
        AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INT) IS NOT NULL),
c AS (SELECT *, coalesce(lag((gender, age, occupation, zip)) OVER w = (gender, age, occupation, zip), false) AS same
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY file_name, line_no)),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY file_name, line_no) AS INT) AS version FROM c WHERE NOT same)
SELECT user_id, version, gender, age, occupation, zip, file_name, line_no,
       version = max(version) OVER (PARTITION BY user_id) AS is_current
FROM v
"""


def load_raw_export(spark: SparkSession, folder: str, out: str, encoding: str = "UTF-8") -> DataFrame:
    """Load a folder of raw movies and ratings files, and count the ratings of every listed movie.

    `encoding` is that of the files (UTF-8, ISO-8859-1 or US-ASCII). The typed tables go to `out/movies`
    and `out/ratings`. Returns a row for each movies line, repeated ids included: movie_id, title, genres and
    n_ratings, the number of ratings lines with that id. A malformed line stops the job and names its place.
    """
    require_absent(spark, out)
    for kind in ("movies", "ratings"):
        lines = landing.read_dat_lines(spark, folder, kind, encoding, with_line_numbers=False)
        try:
            landing.parse(lines, kind).drop("file_name", "line_no").write.parquet(f"{out}/{kind}")
        except Exception:
            # If a malformed line is the reason, this stops at it and names its number.
            landing.parse(landing.read_dat_lines(spark, folder, kind, encoding), kind).count()
            raise
    counts = count_by(spark.read.parquet(f"{out}/ratings"), "movie_id", "n_ratings")
    counted = lookup(spark.read.parquet(f"{out}/movies"), counts, "movie_id")
    return counted.select("movie_id", "title", "genres", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"))


def run_user_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return user_history_job(read_line_table(spark, folder, "landing_lines"), out or new_folder(spark, "user-history"))


def run_load_raw_export(spark: SparkSession, folder: str, out: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    return load_raw_export(spark, folder, out or new_folder(spark, "export"), encoding)
