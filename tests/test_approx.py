"""Approximate queries against exact answers computed by DuckDB, within the stated bounds."""

import math
import os

import pytest

from marquee.plans import approx, catalog, words, zips
from oracle import duck

SCALES = ["sf0.001", "odd", "sf0.01"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_raters_estimates(spark, scale):
    got = {r.movie_id: r.n_raters_est for r in approx.run_approx_distinct_raters_per_movie(spark, folder(scale)).collect()}
    _, exact = duck(folder(scale), "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY movie_id")
    assert set(got) == {m for m, _ in exact}
    for m, n in exact:
        assert got[m] >= 1 and abs(got[m] - n) <= 0.1 * n


def _rank_ok(values_sorted, est, p, n):
    """Some position of `est` in the sorted values is within ceil(1% n) of ceil(p n)."""
    target = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    lo = next(i for i, v in enumerate(values_sorted) if v == est) + 1
    hi = len(values_sorted) - next(i for i, v in enumerate(reversed(values_sorted)) if v == est)
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("scale", SCALES)
def test_genre_medians(spark, scale):
    got = {r.genre: r for r in approx.run_approx_median_rating_per_genre(spark, folder(scale)).collect()}
    sql = f"""
      WITH g AS (SELECT movie_id, unnest({catalog.GENRES_SQL_EXPR}) AS genre FROM {catalog.CURRENT_MOVIES_SQL})
      SELECT genre, list_sort(list(rating)) FROM ratings JOIN g USING (movie_id) GROUP BY genre"""
    _, exact = duck(folder(scale), sql)
    assert set(got) == {g for g, _ in exact}
    for g, values in exact:
        assert got[g].n_ratings == len(values)
        assert _rank_ok(values, got[g].median_est, 0.5, len(values))


@pytest.mark.parametrize("scale", SCALES)
def test_age_quartiles(spark, scale):
    got = {r.zip: r for r in zips.run_approx_age_quantiles_by_zip(spark, folder(scale)).collect()}
    _, exact = duck(
        folder(scale),
        "SELECT zip, list_sort(list(age)) FROM raters WHERE zip IS NOT NULL AND age IS NOT NULL GROUP BY zip",
    )
    assert set(got) == {z for z, _ in exact}
    for z, ages in exact:
        r = got[z]
        assert r.n_users == len(ages)
        for p, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(ages, est, p, len(ages))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sampled_mean(spark, scale):
    f = 0.01
    row = approx.run_sampled_rating_mean(spark, folder(scale), f, seed=5).first()
    again = approx.run_sampled_rating_mean(spark, folder(scale), f, seed=5).first()
    assert tuple(row) == tuple(again)
    _, [(n, mean, sd)] = duck(folder(scale), "SELECT count(*), avg(rating), stddev_pop(rating) FROM ratings")
    assert abs(row.n_sampled - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert abs(row.mean_rating - mean) <= 4 * sd / math.sqrt(row.n_sampled)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    phi, eps = 0.001, 0.0001
    got = {r.word: r.n_est for r in words.run_approx_heavy_hitter_words(spark, folder(scale)).collect()}
    _, exact = duck(folder(scale), words.WORD_COUNT_SQL)
    total = sum(n for _, n in exact)
    for w, n in exact:
        if n >= phi * total:
            assert w in got and abs(got[w] - n) <= eps * total
        if n < (phi - eps) * total:
            assert w not in got


def test_sample_does_not_depend_on_partitions(spark, scratch):
    rows = spark.range(20000).selectExpr("id AS user_id", "1L AS movie_id", "double(id % 5 + 1) AS rating", "id AS ts")
    rows.coalesce(1).write.option("parquet.block.size", 20000).parquet(f"{scratch}/ratings.parquet")
    found = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("10k", "100m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(approx.run_sampled_rating_mean(spark, scratch, 0.1, seed=3).first())
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and 1800 < found[0].n_sampled < 2200
