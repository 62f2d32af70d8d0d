"""Upkeep jobs: what they write, and corrected means against an exact solution."""

import os

import numpy as np
import pytest

from marquee.plans import text_index, upkeep
from oracle import rows_of


def test_merged_movies_take_their_ratings_along(spark, scratch):
    # Made-up movies; 3, 5 and 9 share their current title.
    movies = spark.createDataFrame(
        [(5, "Tide (1998)", "Drama|War", 1), (3, "Tide (1998)", None, 2), (9, "Old", "War", 3), (9, "Tide (1998)", "Comedy|", 4), (4, "tide (1998)", "", 5)],
        "movie_id long, title string, genres string, line_no long",
    )
    ratings = spark.createDataFrame([(1, m, 4.0, None) for m in (3, 5, 5, 9, 77)], "user_id long, movie_id long, rating double, ts long")
    found = upkeep.merge_movies_job(movies, ratings, f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [(3, "Tide (1998)", "Comedy|Drama|War", 3, 4), (4, "tide (1998)", "", 1, 0)]
    assert sorted(r.movie_id for r in spark.read.parquet(f"{scratch}/out/ratings").collect()) == [3, 3, 3, 3, 77]


def test_erased_users_leave_no_line(spark, scratch):
    # Made-up lines, malformed on purpose.
    owned = ["0042::7::5", "x42::F::18", "42;7;4", "42", "042:1"]
    kept = ["142::7::5", "::42::3", "", " ", "4::2::1", "99999999999999999999942::1::1"]
    rows = [(f, i, v) for f in ("ratings_fix.dat", "movies.dat") for i, v in enumerate(owned + kept)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    found = upkeep.erase_users_job(lines, [42, 7], f"{scratch}/out")
    assert rows_of(found) == rows_of(lines.where(f"file_name = 'movies.dat' OR line_no >= {len(owned)}"))
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/erased").collect()] == [("ratings_fix.dat", len(owned))]
    assert [r.value for r in spark.read.text(f"{scratch}/out/files/file_name=ratings_fix.dat").collect()] == kept
    once = upkeep.erase_users_job(lines, [42], f"{scratch}/a")
    assert rows_of(upkeep.erase_users_job(once, [4], f"{scratch}/b")) == rows_of(upkeep.erase_users_job(lines, [4, 42], f"{scratch}/c"))


@pytest.mark.parametrize("penalty", [5.0, 0.5])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_adjusted_ratings_equal_the_exact_solution(spark, scale, penalty):
    ratings = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "ratings.parquet"))
    rows = ratings.select("user_id", "movie_id", "rating").collect()
    users, u = np.unique([r.user_id for r in rows], return_inverse=True)
    movies, m = np.unique([r.movie_id for r in rows], return_inverse=True)
    rating = np.array([r.rating for r in rows])
    both, left = np.zeros((len(users), len(movies))), rating - rating.mean()
    np.add.at(both, (u, m), 1)
    matrix = np.block([[np.diag(both.sum(axis=1)), both], [both.T, np.diag(both.sum(axis=0))]]) + penalty * np.eye(sum(both.shape))
    offsets = np.linalg.solve(matrix, np.append(np.bincount(u, left), np.bincount(m, left)))[len(users) :]
    found = {r.movie_id: r for r in upkeep.adjusted_movie_ratings(ratings, penalty).collect()}
    assert sorted(found) == movies.tolist()
    for movie, offset, n in zip(movies.tolist(), offsets, both.sum(axis=0)):
        assert found[movie].n_ratings == n and abs(found[movie].adjusted_rating - rating.mean() - offset) < 0.001


def test_adjusted_ratings_without_ratings(spark):
    assert upkeep.adjusted_movie_ratings(spark.createDataFrame([], "user_id long, movie_id long, rating double")).count() == 0


def test_index_finds_a_word_in_one_folder(spark, scratch):
    rows = [("a.txt", 1, "the cat the"), ("a.txt", 3, "The cat"), ("b.txt", 2, "the"), ("b.txt", 4, " \t")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    text_index.text_index_job(lines, f"{scratch}/index")
    found = text_index.find_word(spark, f"{scratch}/index", "the")
    assert sorted(map(tuple, found.collect())) == [("the", "a.txt", 2, [1]), ("the", "b.txt", 1, [2])]
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString()
    assert text_index.find_word(spark, f"{scratch}/index", "dog").count() == 0
