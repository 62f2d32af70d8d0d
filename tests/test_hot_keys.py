"""Queries over made-up tables where one user, one movie and one word each hold a third
of their table, spread over many input files, compared with their reference SQL."""

import os
import random

import pytest

from marquee.plans import cohorts, movies, raters, trends, words


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    rnd = random.Random(7)
    folder = str(tmp_path_factory.mktemp("hot"))
    users = [(u, rnd.choice(["M", "F", "M ", None]), rnd.choice([1, 18, 25, None]), "1",
              rnd.choice(["00501", "10001-1234", " 75080", None]), u) for u in range(1, 61)]
    users += [(5, "F", 56, "2", "00501", 100), (9, None, None, None, None, 101)]
    titles = [(m, f"Film {m} (19{m % 90 + 10})", rnd.choice(["Action|Drama", "Drama", "Comedy|", None, "drama"]), m)
              for m in range(1, 31)]
    ratings = []
    for i in range(6000):
        u = 1 if i % 3 == 0 else rnd.randint(2, 70)
        m = 1 if i % 3 == 1 else rnd.randint(2, 35)
        ts = None if i % 97 == 0 else 1_600_000_000 + i * 600 - rnd.randint(0, 5000)
        ratings.append((u, m, float(rnd.randint(1, 5)), ts))
    ratings += ratings[:50]
    lines = [("a.txt" if i % 2 else "b.txt", i, " ".join(["the"] * 5 + [rnd.choice(["cat", "dog", "The", "x,y"]) for _ in range(10)]))
             for i in range(1, 400)]
    spark.createDataFrame(users, "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint") \
        .repartition(5).write.parquet(os.path.join(folder, "raters.parquet"))
    spark.createDataFrame(titles, "movie_id bigint, title string, genres string, line_no bigint") \
        .repartition(3).write.parquet(os.path.join(folder, "movies.parquet"))
    spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, ts bigint") \
        .repartition(13).write.parquet(os.path.join(folder, "ratings.parquet"))
    spark.createDataFrame(lines, "file_name string, line_no bigint, value string") \
        .repartition(7).write.parquet(os.path.join(folder, "text_lines.parquet"))
    return folder


HOT_JOINS = {
    "movies_in_rating_band": (movies.run_movies_in_rating_band, {"user_id"}),
    "enriched_ratings": (movies.run_enriched_ratings, {"user_id", "movie_id"}),
    "rating_vs_earlier_mean": (trends.run_rating_vs_earlier_mean, {"movie_id"}),
    "cohort_rating_cube": (cohorts.run_cohort_rating_cube, {"user_id"}),
}


@pytest.mark.parametrize("name", sorted(HOT_JOINS))
def test_joins_of_ratings_split_hot_keys(spark, hot_folder, name):
    """Each join that reads ratings row by row splits the partition of a hot key; all others only see groups."""
    run, keys = HOT_JOINS[name]
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = run(spark, hot_folder)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
        assert joins and {k for line in joins if "skew=true" in line for k in keys if f"[{k}#" in line} == keys
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
