"""Word statistics over line tables (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import tokens
from marquee.operators import lookup, top_k_with_ties
from marquee.sources.text import read_line_table

# DuckDB spelling of `tokens`, shared by the reference SQL below.
TOKENS_SQL_EXPR = "regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')"


def word_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: file_name, line_no, 1-based position, word."""
    return lines.select(
        "file_name", "line_no", F.posexplode(tokens("value")).alias("_pos", "word")
    ).select("file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "word")


WORD_TOKENS_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT file_name, line_no, {TOKENS_SQL_EXPR} AS t FROM text_lines)
"""


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every distinct token (byte-exact) over all lines. Counting is
    two-phase, so very common words are pre-summed in every task."""
    return (
        lines.select(F.explode(tokens(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word
"""


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of every token within each file."""
    return (
        lines.select("file_name", F.explode(tokens("value")).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS n FROM (
  SELECT file_name, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY file_name, word
"""


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Tokens with rank <= k by count (ties at the cut kept)."""
    return top_k_with_ties(word_count(lines), "n", k).select("word", "n", "rank")


TOP_WORDS_SQL = f"""
SELECT word, n, rank FROM (
  SELECT word, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM ({WORD_COUNT_SQL})
) WHERE rank <= 100
"""


def word_line_frequency(lines: DataFrame) -> DataFrame:
    """Per token: lines and distinct files containing it. (file_name, line_no) is unique."""
    per_line = lines.select(
        "file_name", "line_no", F.explode(F.array_distinct(tokens("value"))).alias("word")
    )
    per_file = per_line.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.groupBy("word").agg(
        F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


WORD_LINE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT (file_name, line_no)) AS n_lines, count(DISTINCT file_name) AS n_files
FROM (SELECT file_name, line_no, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word
"""


def approx_heavy_hitter_words(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Tokens making up at least `phi` of all tokens.

    Counts are exact here (two-phase aggregation, so the error bound `eps` is met with
    zero error); the total is a scalar subquery over the same counts, so no row of the
    counts is ever brought together with all others.
    """
    del eps  # exact counts satisfy any error bound
    counts = word_count(lines)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(phi) * total).select(
        "word", F.col("n").alias("n_est")
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The tokens that set each file apart: file_name, word, n, n_files, score, rank.

    score = n * ln(files / n_files), n being the token's occurrences in the file and n_files the number of files
    that contain it, among all files with a token. Tokens found in every file are left out. Scores
    equal to six decimals share a rank; all tokens with rank <= k are kept.

    Each task cuts a file's tokens to its own best before they meet, so a very large file isn't ranked
    whole in one task.
    """
    counts = word_count_by_file(lines)
    files = counts.select(F.count_distinct("file_name")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < files)
    scored = lookup(counts, spread, "word", "inner").withColumn("score", F.col("n") * F.ln(files / F.col("n_files")))
    best = Window.partitionBy("file_name").orderBy(F.round("score", 6).desc())
    ranked = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k)
    return ranked.select("file_name", "word", "n", "n_files", "score", "rank")


FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
f AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
s AS (SELECT file_name, word, n, n_files, n * ln((SELECT count(DISTINCT file_name) FROM c) / n_files) AS score
      FROM c JOIN f USING (word) WHERE n_files < (SELECT count(DISTINCT file_name) FROM c))
SELECT *, CAST(rank() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC) AS INTEGER) AS rank FROM s QUALIFY rank <= 10
"""


def run_file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return file_keywords(read_line_table(spark, folder, "text_lines"), k)


def run_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return word_tokens(read_line_table(spark, folder, "text_lines"))


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_line_table(spark, folder, "text_lines"))


def run_word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_by_file(read_line_table(spark, folder, "text_lines"))


def run_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return top_words(read_line_table(spark, folder, "text_lines"), k)


def run_word_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return word_line_frequency(read_line_table(spark, folder, "text_lines"))


def run_approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_words(read_line_table(spark, folder, "text_lines"))
