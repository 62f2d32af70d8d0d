"""Jobs that keep the movie tables in order: merging entries, erasing users, charts, and corrected means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import genre_list, month_of
from marquee.operators import count_by, lookup
from marquee.plans.catalog import CURRENT_MOVIES_SQL, GENRES_SQL_EXPR, latest_movies
from marquee.session import new_folder, stored
from marquee.sources.paths import require_absent
from marquee.sources.tables import read_table, read_tables
from marquee.sources.text import read_line_table


def merge_movies_job(movies: DataFrame, ratings: DataFrame, out: str) -> DataFrame:
    """Give movies listed under several ids one entry each, under the smallest id.

    Ids with equal current titles are one movie. `out/movies` has movie_id, title, genres (the distinct ones of all its
    ids, sorted, joined by '|'), n_ids and n_ratings. `out/ratings` has all ratings, with the ids that stay; ids without a
    movies row keep theirs. Returns the movies.
    """
    spark = movies.sparkSession
    require_absent(spark, out)
    current = latest_movies(movies)
    genre = F.explode_outer(genre_list("genres"))
    merged = (
        current.select("movie_id", "title", genre.alias("genre"))
        .groupBy("title")
        .agg(F.min("movie_id").alias("kept"), F.array_join(F.sort_array(F.collect_set("genre")), "|").alias("genres"))
    )
    kept = stored(lookup(current.select("movie_id", "title"), merged.select("title", "kept"), "title").select("movie_id", "kept"), "merged-ids")
    moved = lookup(ratings, kept.where("movie_id != kept"), "movie_id")
    moved.withColumn("movie_id", F.coalesce("kept", "movie_id")).select(*ratings.columns).write.parquet(f"{out}/ratings")
    counts = count_by(spark.read.parquet(f"{out}/ratings"), "movie_id", "n_ratings").withColumnRenamed("movie_id", "kept")
    sizes = count_by(kept, "kept", "n_ids")
    every = merged.join(sizes, "kept").join(counts, "kept", "left").select(
        F.col("kept").alias("movie_id"), "title", "genres", "n_ids", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings")
    )
    every.write.parquet(f"{out}/movies")
    return spark.read.parquet(f"{out}/movies")


MERGE_MOVIES_JOB_SQL = f"""
WITH m AS {CURRENT_MOVIES_SQL},
r AS (SELECT title, count(*) AS n FROM ratings JOIN m USING (movie_id) GROUP BY title),
g AS (SELECT title, string_agg(genre, '|' ORDER BY genre) AS genres
      FROM (SELECT DISTINCT title, unnest({GENRES_SQL_EXPR}) AS genre FROM m) GROUP BY title)
SELECT min(movie_id) AS movie_id, title, coalesce(any_value(g.genres), '') AS genres, count(*) AS n_ids,
       coalesce(any_value(r.n), 0) AS n_ratings
FROM m LEFT JOIN r USING (title) LEFT JOIN g USING (title) GROUP BY title
"""


def monthly_charts_job(ratings: DataFrame, movies: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Each month's most-rated movies with their rank of the month before, in one folder for each month.

    rank is 1 plus the number of movies with more ratings in that UTC month; ranks up to `k` are listed.
    previous_rank counts all movies rated in the month before, and is null for one that wasn't. Returns month
    ('YYYY-MM'), movie_id, title (current, null if unknown), n_ratings, rank and previous_rank.

    Movies aren't ranked one by one: ranks follow from how many movies have each number of ratings.
    """
    spark = ratings.sparkSession
    require_absent(spark, out)
    month = month_of("ts").alias("month")
    counts = stored(ratings.where("ts IS NOT NULL").groupBy(month, "movie_id").agg(F.count(F.lit(1)).alias("n_ratings")), "monthly-counts")
    above = Window.partitionBy("month").orderBy(F.desc("n_ratings")).rowsBetween(Window.unboundedPreceding, -1)
    levels = counts.groupBy("month", "n_ratings").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.select("month", "n_ratings", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    charted = lookup(counts, levels.where(F.col("rank") <= k), ["month", "n_ratings"], "inner")
    following = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), 1), "yyyy-MM")
    before = lookup(counts, levels, ["month", "n_ratings"]).select(
        following.alias("month"), "movie_id", F.col("rank").alias("previous_rank")
    )
    titled = charted.join(before, ["month", "movie_id"], "left").join(latest_movies(movies, ["title"]), "movie_id", "left")
    chart = titled.select("month", "movie_id", "title", "n_ratings", "rank", "previous_rank")
    chart.repartition("month").sortWithinPartitions("month", "rank", "movie_id").write.partitionBy("month").parquet(out)
    return spark.read.schema(chart.schema).parquet(out).select(*chart.columns)


MONTHLY_CHARTS_JOB_SQL = f"""
WITH c AS (SELECT date_trunc('month', make_timestamp(ts * 1000000)) AS m, movie_id, count(*) AS n_ratings
           FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY m ORDER BY n_ratings DESC) AS INTEGER) AS rank FROM c)
SELECT strftime(r.m, '%Y-%m') AS month, r.movie_id, title, r.n_ratings, r.rank, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.movie_id = r.movie_id AND p.m + INTERVAL 1 MONTH = r.m
LEFT JOIN {CURRENT_MOVIES_SQL} t ON t.movie_id = r.movie_id WHERE r.rank <= 10
"""


def erase_users_job(lines: DataFrame, user_ids: Sequence[int] | DataFrame, out: str) -> DataFrame:
    """Erase users from the users and ratings files of an export, malformed lines included.

    A line belongs to the user whose id is the first run of digits before its first ':' or ';', leading zeros aside. All
    other lines stay as they are, and so do other files. The cleaned files go to `out/files`, one folder of text for each
    file, lines in order; the number of erased lines per file to `out/erased`. Returns the lines that stay.
    """
    spark = lines.sparkSession
    require_absent(spark, out)
    ids = user_ids if isinstance(user_ids, DataFrame) else spark.createDataFrame([(int(i),) for i in user_ids], "user_id long")
    digits = F.regexp_extract(F.regexp_extract("value", "^[^:;]*", 0), "[0-9]+", 0)
    cleaned = F.col("file_name").contains("users") | F.col("file_name").contains("ratings")
    # Compared as text: a malformed id can have any number of digits.
    owned = lines.withColumn("_user", F.when(cleaned, F.regexp_replace(digits, "^0+(?=[0-9])", "")))
    erased = ids.select(F.col("user_id").cast("string").alias("_user")).distinct().withColumn("_erased", F.lit(True))
    marked = stored(lookup(owned, erased, "_user").select("file_name", "line_no", "value", "_erased"), "marked-lines")
    left = marked.where("_erased IS NULL").drop("_erased")
    in_order = left.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    in_order.select("file_name", "value").write.partitionBy("file_name").text(f"{out}/files")
    count_by(marked.where("_erased"), "file_name", "n_erased").write.parquet(f"{out}/erased")
    return left


ERASE_USERS_JOB_SQL = """
SELECT file_name, line_no, value FROM landing_lines
WHERE NOT ((contains(file_name, 'users') OR contains(file_name, 'ratings'))
           AND ltrim(regexp_extract(regexp_extract(value, '^[^:;]*'), '[0-9]+'), '0') = '42')
"""


def adjusted_movie_ratings(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4) -> DataFrame:
    """Mean ratings corrected for how generous a movie's raters are: movie_id, n_ratings, avg_rating, adjusted_rating.

    Each user and each movie has an offset from the overall mean. Together they make the squared errors of all ratings,
    plus `penalty` times all squared offsets, as small as possible; adjusted_rating is the mean plus the movie's offset,
    within `tolerance` of the exact solution.

    The users' best offsets follow from those of the movies, which leaves linear equations in the movies alone. They are
    solved by conjugate gradients. Each step adds up ratings per user and per movie, so heavy users and popular movies
    are reduced in many tasks, and only sums over all movies reach the driver.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    left = F.sum(F.col("rating") - F.lit(mean))
    pairs = stored(ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), left.alias("left")), "rated-pairs")

    def through_users(value: str, of_users: DataFrame) -> DataFrame:
        """What the users' offsets for `value` add up to for each movie."""
        per_user = of_users.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + penalty)).alias("offset"))
        back = lookup(pairs, per_user, "user_id", "inner")
        return back.groupBy("movie_id").agg(F.sum(F.col("n") * F.col("offset")).alias("shared"))

    movies = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("left").alias("total"))
    start = movies.join(through_users("left", pairs), "movie_id")
    weight = F.col("n") + penalty
    state = start.select("movie_id", "n", "total", F.lit(0.0).alias("x"), (F.col("total") - F.col("shared")).alias("r"))
    state = stored(state.withColumn("p", F.col("r") / weight), "movie-offsets")
    while True:
        rest, steep = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") ** 2 / weight)).first()
        # No offset is farther off than the length of the rest divided by the penalty.
        if not rest or rest**0.5 <= tolerance * penalty:
            break
        moved = lookup(pairs, state.select("movie_id", "p"), "movie_id", "inner").withColumn("moved", F.col("n") * F.col("p"))
        turned = state.join(through_users("moved", moved), "movie_id").withColumn("q", weight * F.col("p") - F.col("shared"))
        turned = stored(turned, "movie-offsets")
        far = steep / turned.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        turned = turned.withColumns({"x": F.col("x") + far * F.col("p"), "r": F.col("r") - far * F.col("q")})
        again = turned.agg(F.sum(F.col("r") ** 2 / weight)).first()[0] / steep
        state = turned.select("movie_id", "n", "total", "x", "r", (F.col("r") / weight + again * F.col("p")).alias("p"))
    average = F.lit(mean) + F.col("total") / F.col("n")
    return state.select("movie_id", F.col("n").alias("n_ratings"), average.alias("avg_rating"), (F.lit(mean) + F.col("x")).alias("adjusted_rating"))


def run_merge_movies_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return merge_movies_job(*read_tables(spark, folder, "movies", "ratings"), out or new_folder(spark, "merged-movies"))


def run_monthly_charts_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    return monthly_charts_job(*read_tables(spark, folder, "ratings", "movies"), out or new_folder(spark, "charts"), k)


def run_erase_users_job(spark: SparkSession, folder: str, out: str | None = None, user_ids: Sequence[int] = (42,)) -> DataFrame:
    return erase_users_job(read_line_table(spark, folder, "landing_lines"), user_ids, out or new_folder(spark, "erased"))


def run_adjusted_movie_ratings(spark: SparkSession, folder: str, penalty: float = 5.0) -> DataFrame:
    return adjusted_movie_ratings(read_table(spark, folder, "ratings"), penalty)
