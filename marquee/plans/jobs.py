"""File-writing jobs over an export landing folder or a folder of text files.

Every job reads a line table (file_name, line_no, value), writes its result as text lines
to a folder that must not exist yet, and returns the result with its types: read back from
the written lines, or, where the written layout rounds values (the rating band), the exact
result that was checkpointed before writing. Outputs are sorted by a range-partitioned sort, so even a large result is written
by many tasks while the part files, taken in name order, stay in report order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import element_contains_any, two_decimals
from marquee.operators import bottom_k, current_rows, restrict_to, top_k_with_ties
from marquee.plans import catalog, raters as rater_plans, words, zips
from marquee.session import checkpoint_root, new_folder
from marquee.sources import landing
from marquee.sources.paths import is_complete_output, list_dirs, require_absent
from marquee.sources.sinks import read_key_values, tab_line, write_lines, write_report
from marquee.sources.tables import read_table
from marquee.sources.text import read_line_table


def _read_tab_lines(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    return read_key_values(spark, path, schema)


# --- counting raters -------------------------------------------------------------------


def active_raters_job(lines: DataFrame, out: str, n: int = 50) -> DataFrame:
    """Users with more than n ratings lines, written as '{user_id}<TAB>{n_ratings}' in
    user-id text order (so 10 precedes 2)."""
    spark = lines.sparkSession
    require_absent(spark, out)
    ratings = landing.parse(lines, "ratings", ("user_id", "movie_id"))
    result = rater_plans.active_raters(ratings, n)
    write_lines(result, out, tab_line("user_id", "n_ratings"), [F.col("user_id").cast("string")])
    return _read_tab_lines(spark, out, [("user_id", "bigint"), ("n_ratings", "bigint")])


TOP_RATERS_HEADER = "UserId Age Gender \tCount\t"


def top_raters_job(lines: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Report of the users with rank <= k by ratings lines (ties kept), with age and gender
    from their last users line in (file_name, line_no) order: a header line, then
    '{user_id} {age}<TAB><TAB>{gender} <TAB>{n_ratings}' by count descending, then id as text."""
    spark = lines.sparkSession
    require_absent(spark, out)
    ratings = landing.parse(lines, "ratings", ("user_id", "movie_id"))
    users = landing.parse(lines, "users", ("user_id", "gender", "age"))
    counts = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    winners = top_k_with_ties(counts, "n_ratings", k).select("user_id", "n_ratings")
    ordered_users = restrict_to(users, winners, "user_id").withColumn(
        "_order", F.struct("file_name", "line_no")
    )
    profile = current_rows(ordered_users, "user_id", "_order", ["age", "gender"])
    result = winners.join(profile, "user_id", "left").select("user_id", "age", "gender", "n_ratings")
    checkpoint_root(spark)
    result = result.checkpoint()
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    line = F.concat(
        text("user_id"), F.lit(" "), text("age"), F.lit("\t\t"), text("gender"), F.lit(" \t"), text("n_ratings")
    )
    write_report(
        result, out, line, [F.col("n_ratings").desc(), F.col("user_id").cast("string")], TOP_RATERS_HEADER
    )
    return result


# --- genres of titles ------------------------------------------------------------------


def title_genres_job(lines: DataFrame, titles: str, out: str) -> DataFrame:
    """One line: the sorted distinct genres of movies lines whose whole title occurs in
    `titles`. No match writes no line."""
    spark = lines.sparkSession
    require_absent(spark, out)
    mv = landing.parse(lines, "movies", ("movie_id", "title", "genres"))
    result = catalog.genres_of_titles(mv, titles)
    write_lines(result, out, F.col("genres"))
    return spark.read.text(out).select(F.col("value").alias("genres"))


def title_search_genres_job(lines: DataFrame, fragments: Sequence[str], out: str) -> DataFrame:
    """'{genre}<TAB>0' for each distinct genre of movies lines whose title contains any
    fragment, ordered by genre; the 0 is a placeholder column."""
    spark = lines.sparkSession
    require_absent(spark, out)
    mv = landing.parse(lines, "movies", ("movie_id", "title", "genres"))
    result = catalog.genres_by_title_search(mv, fragments)
    write_lines(result, out, tab_line("genre", F.lit(0)), [F.col("genre")])
    return _read_tab_lines(spark, out, [("genre", "string"), ("_zero", "int")]).select("genre")


# --- postal-code ages ------------------------------------------------------------------

ZIP_MEANS_SCHEMA = [("zip", "string"), ("avg_age", "double")]


def write_zip_means(users: DataFrame, path: str) -> None:
    """Stage 1: '{zip}<TAB>{avg_age}' lines. A double's text is its shortest exact form,
    so it reads back as the identical double."""
    write_lines(zips.avg_age_by_zip(users), path, tab_line("zip", "avg_age"), [F.col("zip")])


def read_zip_means(spark: SparkSession, path: str) -> DataFrame:
    return _read_tab_lines(spark, path, ZIP_MEANS_SCHEMA)


def _zip_report(means: DataFrame, out: str, k: int, descending: bool) -> DataFrame:
    order = [F.col("avg_age").asc(), F.col("zip").asc()]
    report = [F.col("avg_age").desc(), F.col("zip").asc()] if descending else order
    cut = bottom_k(means.where(F.col("avg_age").isNotNull()), order, k, "position", report)
    write_lines(cut, out, tab_line("zip", "avg_age"), [F.col("position")])
    spark = means.sparkSession
    back = read_zip_means(spark, out)
    # Report order is the order of lines; positions are recomputed from the values.
    return bottom_k(back, order, k, "position", report).select("zip", "avg_age", "position")


def zip_age_job(lines: DataFrame, stage1: str, out: str, k: int = 105) -> DataFrame:
    """Two stages: mean age per zip to `stage1`, then the k lowest means (ties by zip)
    listed highest first to `out`."""
    spark = lines.sparkSession
    require_absent(spark, stage1)
    require_absent(spark, out)
    users = landing.parse(lines, "users", ("user_id", "gender", "age", "zip"))
    write_zip_means(users, stage1)
    return _zip_report(read_zip_means(spark, stage1), out, k, descending=True)


def zip_age_ascending_job(lines: DataFrame, stage1: str, out: str, k: int = 10) -> DataFrame:
    """Mean age per zip to `stage1`, then the k lowest means, lowest first, to `out`."""
    spark = lines.sparkSession
    require_absent(spark, stage1)
    require_absent(spark, out)
    users = landing.parse(lines, "users", ("user_id", "gender", "age", "zip"))
    write_zip_means(users, stage1)
    return _zip_report(read_zip_means(spark, stage1), out, k, descending=False)


def zip_age_restart(raters: DataFrame, stage1: str, out: str, k: int = 105) -> DataFrame:
    """Rerun of the two-stage zip job: a complete stage-1 folder from an earlier run is
    reused as it is; without one, stage 1 runs first. Where a stopped run left an unfinished
    folder, stage 1 goes to a new one beside it. The report goes to a new folder."""
    spark = raters.sparkSession
    require_absent(spark, out)
    parent, name = stage1.rstrip("/").rsplit("/", 1)
    again = f"{name}-again-"
    written = [f"{parent}/{d}" for d in sorted(list_dirs(spark, parent)) if d == name or d.startswith(again)]
    means = next((path for path in written if is_complete_output(spark, path)), None)
    if means is None:
        means = f"{parent}/{again}{uuid.uuid4().hex[:8]}" if written else stage1
        write_zip_means(raters, means)
    return _zip_report(read_zip_means(spark, means), out, k, descending=True)


# --- rating band -----------------------------------------------------------------------


def rating_band_job(
    lines: DataFrame,
    out: str,
    gender: str = "M",
    tags: Sequence[str] = ("Action", "Drama"),
    low: float = 4.4,
    high: float = 4.7,
) -> DataFrame:
    """Tagged movies whose mean rating by the gender cohort lies in [low, high]:
    '{movie_id}<TAB>{title}<TAB>{genres}<TAB>{mean, two decimals half-even}' ordered by
    the movie id with 'M' appended, as text. The last tagged line of a movie in
    (file_name, line_no) order gives its title and genres."""
    spark = lines.sparkSession
    require_absent(spark, out)
    ratings = landing.parse(lines, "ratings", ("user_id", "movie_id", "rating"))
    users = landing.parse(lines, "users", ("user_id", "gender"))
    mv = landing.parse(lines, "movies", ("movie_id", "title", "genres"))
    candidates = current_rows(
        mv.where(element_contains_any("genres", list(tags))).withColumn("_order", F.struct("file_name", "line_no")),
        "movie_id",
        "_order",
        ["title", "genres"],
    )
    cohort = users.where(F.col("gender") == gender).select("user_id")
    # One mean for each movie, however popular, meets the candidates.
    means = restrict_to(ratings, cohort, "user_id").groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    # The report rounds the mean while the returned table keeps it exact, so the result
    # is computed once and checkpointed to the shared folder, then both are taken from it.
    checkpoint_root(spark)
    result = (
        means.where(F.col("avg_rating").between(low, high))
        .join(candidates, "movie_id")
        .select("movie_id", "title", "genres", "avg_rating")
        .checkpoint()
    )
    write_lines(
        result.withColumn("_shown", two_decimals("avg_rating")),
        out,
        tab_line("movie_id", "title", "genres", "_shown"),
        [F.concat(F.col("movie_id").cast("string"), F.lit("M"))],
    )
    return result


# --- words -----------------------------------------------------------------------------


def word_count_job(lines: DataFrame, out: str) -> DataFrame:
    """'{word}<TAB>{n}' per distinct token, ordered by word."""
    spark = lines.sparkSession
    require_absent(spark, out)
    write_lines(words.word_count(lines), out, tab_line("word", "n"), [F.col("word")])
    # Tokens never contain a tab, so the line splits cleanly.
    return _read_tab_lines(spark, out, [("word", "string"), ("n", "bigint")])


# --- loading and checking --------------------------------------------------------------


def tagged_input_union(lines: DataFrame) -> DataFrame:
    """Lines of users, movies and ratings files stacked in one table, tagged by kind."""
    return landing.tagged_lines(lines)


def load_dat_files(lines: DataFrame, out: str) -> DataFrame:
    """Parse the users, movies and ratings files into typed Parquet tables under `out`
    (users/, movies/, ratings/) and report per routed file: kind, all lines, skipped
    blank lines and rows written."""
    spark = lines.sparkSession
    require_absent(spark, out)
    for kind in ("users", "movies", "ratings"):
        landing.parse(lines, kind).drop("file_name", "line_no").write.mode("errorifexists").parquet(f"{out}/{kind}")
    blank = landing.is_blank("value")
    return (
        lines.select("file_name", landing.kind_of("file_name").alias("kind"), blank.alias("_blank"))
        .where(F.col("kind").isNotNull())
        .groupBy("file_name", "kind")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("_blank"), 1)).alias("n_blank"),
            F.count(F.when(~F.col("_blank"), 1)).alias("n_rows"),
        )
    )


def check_dat_lines(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Lines of users, movies and ratings files (routed or not) that would fail to parse,
    with the first failed check as reason. With `quarantine`, they are also written there
    as a Parquet table."""
    kind = landing.check_kind_of("file_name")
    bad = (
        lines.select("file_name", "line_no", "value", kind.alias("_kind"))
        .where(F.col("_kind").isNotNull())
        .select("file_name", "line_no", landing.failure_reason(F.col("_kind"), F.col("value")).alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )
    if quarantine is not None:
        require_absent(lines.sparkSession, quarantine)
        bad.write.mode("errorifexists").parquet(quarantine)
        return lines.sparkSession.read.parquet(quarantine)
    return bad


# --- runners over a data folder --------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, "landing_lines")


def run_active_raters_job(spark: SparkSession, folder: str, out: str | None = None, n: int = 50) -> DataFrame:
    return active_raters_job(_landing(spark, folder), out or new_folder(spark, "active-raters"), n)


def run_top_raters_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    return top_raters_job(_landing(spark, folder), out or new_folder(spark, "top-raters"), k)


def run_title_genres_job(spark: SparkSession, folder: str, titles: str, out: str | None = None) -> DataFrame:
    return title_genres_job(_landing(spark, folder), titles, out or new_folder(spark, "title-genres"))


def run_title_search_genres_job(
    spark: SparkSession, folder: str, fragments: Sequence[str], out: str | None = None
) -> DataFrame:
    return title_search_genres_job(_landing(spark, folder), fragments, out or new_folder(spark, "title-search"))


def run_zip_age_job(spark: SparkSession, folder: str, work: str | None = None, k: int = 105) -> DataFrame:
    work = work or new_folder(spark, "zip-age")
    return zip_age_job(_landing(spark, folder), f"{work}/means", f"{work}/report", k)


def run_zip_age_ascending_job(spark: SparkSession, folder: str, work: str | None = None, k: int = 10) -> DataFrame:
    work = work or new_folder(spark, "zip-age-asc")
    return zip_age_ascending_job(_landing(spark, folder), f"{work}/means", f"{work}/report", k)


def run_zip_age_restart(spark: SparkSession, folder: str, work: str | None = None, k: int = 105) -> DataFrame:
    """Run (or rerun) the zip job over the raters table, keeping stage 1 in `work/means`."""
    work = work or new_folder(spark, "zip-age-restart")
    out = f"{work}/report-{uuid.uuid4().hex[:8]}"
    return zip_age_restart(read_table(spark, folder, "raters"), f"{work}/means", out, k)


def run_rating_band_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return rating_band_job(_landing(spark, folder), out or new_folder(spark, "rating-band"))


def run_word_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return word_count_job(read_line_table(spark, folder, "text_lines"), out or new_folder(spark, "word-count"))


def run_tagged_input_union(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_input_union(_landing(spark, folder))


def run_load_dat_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return load_dat_files(_landing(spark, folder), out or new_folder(spark, "loaded"))


def run_check_dat_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    return check_dat_lines(_landing(spark, folder), quarantine or new_folder(spark, "quarantine"))


# --- reference SQL (DuckDB) over the landing_lines view: the routed, typed lines ------

ROUTED_LINES_SQL = """(SELECT file_name, line_no, value, string_split(value, '::') AS f,
  CASE WHEN contains(file_name, 'users.dat') THEN 'users'
       WHEN contains(file_name, 'movies.dat') THEN 'movies'
       WHEN contains(file_name, 'ratings.dat') THEN 'ratings' END AS kind
  FROM landing_lines WHERE NOT regexp_matches(value, '^[ \\t]*$'))"""

LANDING_RATINGS_SQL = f"""(SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id,
  CAST(f[2] AS BIGINT) AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM {ROUTED_LINES_SQL} WHERE kind = 'ratings')"""

LANDING_USERS_SQL = f"""(SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, f[2] AS gender,
  TRY_CAST(f[3] AS INTEGER) AS age, f[5] AS zip FROM {ROUTED_LINES_SQL} WHERE kind = 'users')"""

LANDING_MOVIES_SQL = f"""(SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title,
  f[3] AS genres FROM {ROUTED_LINES_SQL} WHERE kind = 'movies')"""

ACTIVE_RATERS_JOB_SQL = f"""
SELECT user_id, count(*) AS n_ratings FROM {LANDING_RATINGS_SQL} GROUP BY user_id HAVING count(*) > 50
"""

TOP_RATERS_JOB_SQL = f"""
WITH c AS (SELECT user_id, count(*) AS n_ratings FROM {LANDING_RATINGS_SQL} GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY n_ratings DESC) AS rk FROM c),
u AS (SELECT user_id, age, gender FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn FROM {LANDING_USERS_SQL}) WHERE rn = 1)
SELECT r.user_id, u.age, u.gender, r.n_ratings FROM r LEFT JOIN u USING (user_id) WHERE rk <= 10
"""

ZIP_MEANS_SQL = f"""(SELECT zip, avg(CAST(age AS DOUBLE)) AS avg_age FROM {LANDING_USERS_SQL}
  WHERE zip IS NOT NULL GROUP BY zip)"""

ZIP_AGE_JOB_SQL = f"""
WITH c AS (SELECT * FROM {ZIP_MEANS_SQL} ORDER BY avg_age, zip LIMIT 105)
SELECT zip, avg_age, CAST(row_number() OVER (ORDER BY avg_age DESC, zip) AS INTEGER) AS position FROM c
"""

ZIP_AGE_ASCENDING_JOB_SQL = f"""
WITH c AS (SELECT * FROM {ZIP_MEANS_SQL} ORDER BY avg_age, zip LIMIT 10)
SELECT zip, avg_age, CAST(row_number() OVER (ORDER BY avg_age, zip) AS INTEGER) AS position FROM c
"""

RATING_BAND_JOB_SQL = f"""
WITH c AS (SELECT DISTINCT user_id FROM {LANDING_USERS_SQL} WHERE gender = 'M'),
m AS (SELECT movie_id, title, genres FROM (SELECT *, row_number() OVER (
        PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn FROM {LANDING_MOVIES_SQL}
      WHERE contains(genres, 'Action') OR contains(genres, 'Drama')) WHERE rn = 1),
a AS (SELECT movie_id, avg(rating) AS avg_rating FROM {LANDING_RATINGS_SQL}
      WHERE user_id IN (SELECT user_id FROM c) GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres, a.avg_rating FROM a JOIN m USING (movie_id)
WHERE a.avg_rating BETWEEN 4.4 AND 4.7
"""

TAGGED_INPUT_UNION_SQL = f"""
SELECT kind AS source, file_name, line_no, f AS fields FROM {ROUTED_LINES_SQL} WHERE kind IS NOT NULL
"""

LOAD_DAT_FILES_SQL = """
SELECT file_name, kind, count(*) AS n_lines,
  count(*) FILTER (WHERE regexp_matches(value, '^[ \\t]*$')) AS n_blank,
  count(*) FILTER (WHERE NOT regexp_matches(value, '^[ \\t]*$')) AS n_rows
FROM (SELECT *, CASE WHEN contains(file_name, 'users.dat') THEN 'users'
       WHEN contains(file_name, 'movies.dat') THEN 'movies'
       WHEN contains(file_name, 'ratings.dat') THEN 'ratings' END AS kind FROM landing_lines)
WHERE kind IS NOT NULL GROUP BY file_name, kind
"""

CHECK_DAT_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, value, string_split(value, '::') AS f,
  CASE WHEN contains(file_name, 'users') THEN 'users' WHEN contains(file_name, 'movies') THEN 'movies'
       WHEN contains(file_name, 'ratings') THEN 'ratings' END AS kind FROM landing_lines),
d AS (SELECT *, len(f) AS n,
  coalesce(regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS d0,
  coalesce(regexp_matches(f[2], '^[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false) AS d1,
  coalesce(regexp_matches(f[3], '^[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS d2,
  coalesce(regexp_matches(f[4], '^[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) AS d3,
  coalesce(regexp_matches(f[3], '^[0-9]+(\\.[0-9]+)?$'), false) AS r2
  FROM l WHERE kind IS NOT NULL AND NOT regexp_matches(value, '^[ \\t]*$')),
r AS (SELECT file_name, line_no, value, CASE
  WHEN kind = 'users' AND n < 5 THEN 'too_few_fields'
  WHEN kind = 'movies' AND n < 3 THEN 'too_few_fields'
  WHEN kind = 'ratings' AND n < 3 THEN 'too_few_fields'
  WHEN NOT d0 THEN 'bad_id'
  WHEN kind = 'users' AND NOT d2 THEN 'bad_age'
  WHEN kind = 'movies' AND f[2] = '' THEN 'bad_title'
  WHEN kind = 'ratings' AND NOT d1 THEN 'bad_id'
  WHEN kind = 'ratings' AND NOT r2 THEN 'bad_rating'
  WHEN kind = 'ratings' AND n > 3 AND NOT d3 THEN 'bad_ts' END AS reason FROM d)
SELECT file_name, line_no, reason, value FROM r WHERE reason IS NOT NULL
"""

WORD_COUNT_JOB_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines) GROUP BY word
"""
