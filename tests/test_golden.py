"""Known answers on the small hand-made data set, and edge cases around cuts and bands."""

import pytest
from pyspark.sql import functions as F

from fixture_data import tables
from marquee.functions import two_decimals
from marquee.plans import catalog, movies, raters, words, zips


@pytest.fixture(scope="module")
def data(spark):
    return tables(spark)


def ordered(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_active_raters_strict_bound(data):
    users, _, ratings, _ = data
    assert ordered(raters.active_raters(ratings, 2), "user_id") == [(1, 5), (2, 3), (3, 4), (10, 3)]
    assert ordered(raters.active_raters(ratings, 3), "user_id") == [(1, 5), (3, 4)]


def test_genres_of_titles_whole_string(data):
    _, mv, _, _ = data
    out = catalog.genres_of_titles(mv, "Iron Tide (1998),Long Winter, The (1990)").collect()
    assert [tuple(r) for r in out] == [("Action,Documentary,Drama",)]
    assert catalog.genres_of_titles(mv, "Iron Tide").collect() == []


def test_genres_by_title_search(data):
    _, mv, _, _ = data
    got = lambda f: sorted(r.genre for r in catalog.genres_by_title_search(mv, f).collect())
    assert got(["Tide"]) == ["Action", "Documentary", "Drama"]
    assert got(["Orbit"]) == ["Action", "Sci-Fi"]
    assert got(["Salt", "Road"]) == ["Drama", "Western"]
    assert got([]) == []


def test_zip_means_and_cuts(data):
    users, _, _, _ = data
    assert ordered(zips.avg_age_by_zip(users), "zip") == [
        ("00501", 30.0), ("10001-1234", 56.0), ("60601", 30.0), ("75080", 9.5), ("94110", 20.333333333333332)
    ]
    assert ordered(zips.youngest_zips(users, 105), "position") == [
        ("10001-1234", 56.0, 1), ("00501", 30.0, 2), ("60601", 30.0, 3),
        ("94110", 20.333333333333332, 4), ("75080", 9.5, 5),
    ]
    assert ordered(zips.youngest_zips(users, 3), "position") == [
        ("00501", 30.0, 1), ("94110", 20.333333333333332, 2), ("75080", 9.5, 3)
    ]
    assert [r.zip for r in zips.youngest_zips(users, 10, descending=False).orderBy("position").collect()] == [
        "75080", "94110", "00501", "60601", "10001-1234"
    ]


def test_top_raters_keeps_ties_and_unknown_users(data):
    users, _, ratings, _ = data
    assert ordered(raters.top_raters(ratings, users, 3), F.desc("n_ratings"), "user_id") == [
        (1, 25, "M", 5), (3, 18, "M", 4), (2, 35, "F", 3), (10, 30, "M", 3)
    ]
    ten = ordered(raters.top_raters(ratings, users, 10), F.desc("n_ratings"), "user_id")
    assert len(ten) == 9 and (99, None, None, 1) in ten


def test_rating_band(data):
    users, mv, ratings, _ = data
    assert ordered(movies.movies_in_rating_band(ratings, users, mv), "movie_id") == [
        (2, "Iron Tide (1998)", "Action|Drama", 4.4),
        (3, "Long Winter, The (1990)", "Drama", 4.666666666666667),
        (20, "Salt Road (1972)", "Drama|Western", 4.5),
    ]


def test_word_count_keeps_case_and_punctuation(data):
    _, _, _, lines = data
    assert ordered(words.word_count(lines), "word") == [("The", 1), ("cat", 1), ("cat,", 1), ("dog", 2), ("the", 2)]


def test_tokens_keep_vertical_tab_and_nbsp(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a\u000bb c d　e\tf\u000cg\rh")], "file_name string, line_no bigint, value string"
    )
    assert sorted(r.word for r in words.word_count(lines).collect()) == sorted(
        ["a\u000bb", "c d　e", "f", "g", "h"]
    )


def test_top_k_tie_over_the_cut(spark):
    counts = [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11, 5]
    rows = [(i + 1, j) for i, c in enumerate(counts) for j in range(c)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint").withColumn("rating", F.lit(3.0))
    users = spark.createDataFrame([], "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint")
    out = raters.top_raters(ratings, users, 10)
    assert out.count() == 11


def test_band_edges_and_half_even_display(spark):
    def band(ratings_list):
        ratings = spark.createDataFrame(
            [(i + 1, 1, float(r), None) for i, r in enumerate(ratings_list)],
            "user_id bigint, movie_id bigint, rating double, ts bigint",
        )
        users = spark.createDataFrame(
            [(i + 1, "M", 25, "1", "1", 1) for i in range(len(ratings_list))],
            "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
        )
        mv = spark.createDataFrame([(1, "X (2000)", "Drama", 1)], "movie_id bigint, title string, genres string, line_no bigint")
        return movies.movies_in_rating_band(ratings, users, mv).select(two_decimals("avg_rating").alias("s")).collect()

    assert [r.s for r in band([5] * 7 + [4] * 3)] == ["4.70"]  # sum 47 over 10
    assert band([5] * 99 + [4] * 150 + [1]) == []  # 1099 / 250 = 4.396 is dropped
    assert [r.s for r in band([5] * 5 + [4] * 3)] == ["4.62"]  # 37 / 8 = 4.625, half-even


def test_current_row_wins_and_repeats_count(spark):
    users = spark.createDataFrame(
        [(1, "M", 25, "1", "1", 1), (1, "F", 35, "2", "2", 2)],
        "user_id bigint, gender string, age int, occupation string, zip string, line_no bigint",
    )
    ratings = spark.createDataFrame([(1, 5, 3.0, 1), (1, 5, 3.0, 1)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    assert [tuple(r) for r in raters.top_raters(ratings, users, 1).collect()] == [(1, 35, "F", 2)]


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_partition_invariance(data, parts):
    users, mv, ratings, lines = data
    r = ratings.repartition(parts)
    u = users.repartition(parts)
    assert ordered(raters.active_raters(r, 2), "user_id") == [(1, 5), (2, 3), (3, 4), (10, 3)]
    assert ordered(zips.avg_age_by_zip(u), "zip")[3] == ("75080", 9.5)
    assert ordered(movies.movies_in_rating_band(r, u, mv.repartition(parts)), "movie_id")[0][0] == 2
    assert ordered(words.word_count(lines.repartition(parts)), "word")[3] == ("dog", 2)


def test_sessions_split_only_on_gaps_above_limit(spark):
    from marquee.plans.raters import rater_sessions

    ts = [0, 1800, 3601, 3601, 10000, None]
    ratings = spark.createDataFrame(
        [(7, 1, 4.0, t) for t in ts] + [(8, 1, 4.0, 5)], "user_id bigint, movie_id bigint, rating double, ts bigint"
    )
    got = sorted(
        (r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n_ratings)
        for r in rater_sessions(ratings.repartition(3)).collect()
    )
    assert got == [(7, 0, 1800, 2), (7, 3601, 3601, 2), (7, 10000, 10000, 1), (8, 5, 5, 1)]


def test_best_rated_with_fractional_ratings_keeps_every_winner(spark):
    import random

    rnd = random.Random(11)
    # Made-up fractional ratings, spread over many partitions so partial sums merge in
    # varying order.
    rows = [(u, m, round(rnd.uniform(0.5, 5.0), 7), None) for m in range(1, 41) for u in range(1, 60)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint").repartition(13)
    mv = spark.createDataFrame([(m, f"M{m}", "Drama", 1) for m in range(1, 41)], "movie_id bigint, title string, genres string, line_no bigint")
    got = sorted((r.movie_id, r.rank) for r in movies.best_rated_movies(ratings, mv, k=5, m=1).collect())
    means = {}
    for _, m, r, _ in rows:
        means.setdefault(m, []).append(r)
    avg = {m: sum(v) / len(v) for m, v in means.items()}
    order = sorted(avg, key=lambda m: -avg[m])
    want = sorted((m, 1 + sum(1 for o in avg if avg[o] > avg[m] + 1e-12)) for m in order[:5])
    assert got == want
