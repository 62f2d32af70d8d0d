"""Movie catalogue questions: current rows, genre lists, title search, shared titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import contains_any, genre_list, is_substring_of
from marquee.operators import current_rows, sorted_distinct_list
from marquee.sources.tables import read_table

# DuckDB spelling of `genre_list`, shared by the reference SQL below.
GENRES_SQL_EXPR = "list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> ''))"
CURRENT_MOVIES_SQL = """(SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM movies
) WHERE rn = 1)"""


def latest_movies(movies: DataFrame, cols: Sequence[str] = ("title", "genres")) -> DataFrame:
    """One current row per movie: `cols` of the row with the largest line_no. Ask only for
    the columns needed: they travel through the reduction whole."""
    return current_rows(movies, "movie_id", "line_no", list(cols))


LATEST_MOVIES_SQL = f"SELECT * FROM {CURRENT_MOVIES_SQL}"


def exploded_genres(movies: DataFrame, keep: Sequence[str] = ("movie_id",)) -> DataFrame:
    """One row per movies row and distinct genre (`genre`), keeping the `keep` columns."""
    return movies.select(*keep, F.explode(genre_list("genres")).alias("genre"))


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for every distinct genre of each movie's current row."""
    return exploded_genres(latest_movies(movies, ["genres"]))


MOVIE_GENRE_PAIRS_SQL = f"""
SELECT movie_id, unnest({GENRES_SQL_EXPR}) AS genre FROM {CURRENT_MOVIES_SQL}
"""


def genres_of_titles(movies: DataFrame, titles: str) -> DataFrame:
    """At most one row: the sorted, comma-joined distinct genres of every movies row whose
    whole title occurs inside `titles` (never split, case-sensitive, untrimmed)."""
    hits = movies.where(is_substring_of(titles, "title"))
    return sorted_distinct_list(exploded_genres(hits, ()), "genre", ",", alias="genres")


def genres_of_titles_sql(titles_sql: str) -> str:
    """Reference SQL for `genres_of_titles`, given a SQL expression for the titles text."""
    return f"""
WITH g AS (SELECT DISTINCT unnest({GENRES_SQL_EXPR}) AS genre FROM movies
           WHERE contains({titles_sql}, title))
SELECT string_agg(genre, ',' ORDER BY genre) AS genres FROM g HAVING count(*) > 0
"""


def genres_by_title_search(movies: DataFrame, fragments: Sequence[str]) -> DataFrame:
    """One row per distinct genre of the movies rows whose title contains any fragment."""
    hits = movies.where(contains_any("title", list(fragments)))
    return exploded_genres(hits, ()).distinct()


def genres_by_title_search_sql(fragments: Sequence[str]) -> str:
    """Reference SQL for `genres_by_title_search` with literal fragments."""
    if not fragments:
        return "SELECT CAST(NULL AS VARCHAR) AS genre WHERE false"
    cond = " OR ".join("contains(title, '" + f.replace("'", "''") + "')" for f in fragments)
    return f"SELECT DISTINCT unnest({GENRES_SQL_EXPR}) AS genre FROM movies WHERE {cond}"


def movies_named_in_text(movies: DataFrame, text: str) -> DataFrame:
    """Movies rows whose whole title occurs inside `text`, case-sensitive and untrimmed."""
    return movies.where(is_substring_of(text, "title")).select("movie_id", "title", "line_no")


def catalog_genre_list(movies: DataFrame) -> DataFrame:
    """One row (if any genre exists): every distinct genre of every movies row, sorted in
    code-point order and comma-joined."""
    return sorted_distinct_list(exploded_genres(movies, ()), "genre", ",", alias="genres")


CATALOG_GENRE_LIST_SQL = f"""
WITH g AS (SELECT DISTINCT unnest({GENRES_SQL_EXPR}) AS genre FROM movies)
SELECT string_agg(genre, ',' ORDER BY genre) AS genres FROM g HAVING count(*) > 0
"""


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Movies per unordered pair of different genres of their current row.

    Pairs are formed inside each movie's own (short) genre list with array functions, so
    no join and no grouping is needed before the single count."""
    g = F.array_sort(genre_list("genres"))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.size(g) - i - 1),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        latest_movies(movies, ["genres"])
        .select(F.explode(pairs).alias("p"))
        .groupBy("p.genre_a", "p.genre_b")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


GENRE_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT movie_id, unnest({GENRES_SQL_EXPR}) AS genre FROM {CURRENT_MOVIES_SQL})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles held by at least two movie ids in the current catalogue, with those ids."""
    return (
        latest_movies(movies, ["title"])
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


TITLE_COLLISIONS_SQL = f"""
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM {CURRENT_MOVIES_SQL} GROUP BY title HAVING count(*) >= 2
"""


def run_latest_movies(spark: SparkSession, folder: str) -> DataFrame:
    return latest_movies(read_table(spark, folder, "movies"))


def run_movie_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genre_pairs(read_table(spark, folder, "movies"))


def run_genres_of_titles(spark: SparkSession, folder: str, titles: str) -> DataFrame:
    return genres_of_titles(read_table(spark, folder, "movies"), titles)


def run_genres_by_title_search(spark: SparkSession, folder: str, fragments: Sequence[str]) -> DataFrame:
    return genres_by_title_search(read_table(spark, folder, "movies"), fragments)


def run_movies_named_in_text(spark: SparkSession, folder: str, text: str) -> DataFrame:
    return movies_named_in_text(read_table(spark, folder, "movies"), text)


def run_catalog_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_genre_list(read_table(spark, folder, "movies"))


def run_genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return genre_cooccurrence(read_table(spark, folder, "movies"))


def run_title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return title_collisions(read_table(spark, folder, "movies"))
