"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from marquee.plans import catalog, cohorts, movies, quality, raters, release, text_index, trends, upkeep, words, zips
from oracle import assert_same

CASES = {
    "active_raters": (raters.run_active_raters, raters.ACTIVE_RATERS_SQL),
    "latest_raters": (raters.run_latest_raters, raters.LATEST_RATERS_SQL),
    "top_raters": (raters.run_top_raters, raters.TOP_RATERS_SQL),
    "movies_rated_per_user": (raters.run_movies_rated_per_user, raters.MOVIES_RATED_PER_USER_SQL),
    "rater_profiles": (raters.run_rater_profiles, raters.RATER_PROFILES_SQL),
    "monthly_rating_counts": (raters.run_monthly_rating_counts, raters.MONTHLY_RATING_COUNTS_SQL),
    "rating_histogram": (raters.run_rating_histogram, raters.RATING_HISTOGRAM_SQL),
    "zip_rating_activity": (raters.run_zip_rating_activity, raters.ZIP_RATING_ACTIVITY_SQL),
    "avg_age_by_zip": (zips.run_avg_age_by_zip, zips.AVG_AGE_BY_ZIP_SQL),
    "youngest_zips": (zips.run_youngest_zips, zips.YOUNGEST_ZIPS_SQL),
    "youngest_zips_ascending": (zips.run_youngest_zips_ascending, zips.YOUNGEST_ZIPS_ASCENDING_SQL),
    "zip_age_band_counts": (zips.run_zip_age_band_counts, zips.ZIP_AGE_BAND_COUNTS_SQL),
    "latest_movies": (catalog.run_latest_movies, catalog.LATEST_MOVIES_SQL),
    "movie_genre_pairs": (catalog.run_movie_genre_pairs, catalog.MOVIE_GENRE_PAIRS_SQL),
    "catalog_genre_list": (catalog.run_catalog_genre_list, catalog.CATALOG_GENRE_LIST_SQL),
    "genre_cooccurrence": (catalog.run_genre_cooccurrence, catalog.GENRE_COOCCURRENCE_SQL),
    "title_collisions": (catalog.run_title_collisions, catalog.TITLE_COLLISIONS_SQL),
    "movies_in_rating_band": (movies.run_movies_in_rating_band, movies.MOVIES_IN_RATING_BAND_SQL),
    "cohort_genre_ratings": (movies.run_cohort_genre_ratings, movies.COHORT_GENRE_RATINGS_SQL),
    "enriched_ratings": (movies.run_enriched_ratings, movies.ENRICHED_RATINGS_SQL),
    "movie_rating_stats": (movies.run_movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    "genre_rating_stats": (movies.run_genre_rating_stats, movies.GENRE_RATING_STATS_SQL),
    "cohort_genre_means": (movies.run_cohort_genre_means, movies.COHORT_GENRE_MEANS_SQL),
    "most_rated_movies": (movies.run_most_rated_movies, movies.MOST_RATED_MOVIES_SQL),
    "best_rated_movies": (movies.run_best_rated_movies, movies.BEST_RATED_MOVIES_SQL),
    "rater_genre_preferences": (movies.run_rater_genre_preferences, movies.RATER_GENRE_PREFERENCES_SQL),
    "orphan_ratings": (quality.run_orphan_ratings, quality.ORPHAN_RATINGS_SQL),
    "repeated_ratings": (quality.run_repeated_ratings, quality.REPEATED_RATINGS_SQL),
    "repeated_dimension_keys": (quality.run_repeated_dimension_keys, quality.REPEATED_DIMENSION_KEYS_SQL),
    "word_count": (words.run_word_count, words.WORD_COUNT_SQL),
    "word_tokens": (words.run_word_tokens, words.WORD_TOKENS_SQL),
    "word_count_by_file": (words.run_word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "top_words": (words.run_top_words, words.TOP_WORDS_SQL),
    "word_line_frequency": (words.run_word_line_frequency, words.WORD_LINE_FREQUENCY_SQL),
    "rater_sessions": (raters.run_rater_sessions, raters.RATER_SESSIONS_SQL),
    "gender_rating_gap": (movies.run_gender_rating_gap, movies.GENDER_RATING_GAP_SQL),
    "file_keywords": (words.run_file_keywords, words.FILE_KEYWORDS_SQL),
    "rater_retention": (trends.run_rater_retention, trends.RATER_RETENTION_SQL),
    "rating_vs_earlier_mean": (trends.run_rating_vs_earlier_mean, trends.RATING_VS_EARLIER_MEAN_SQL),
    "ratings_by_film_age": (trends.run_ratings_by_film_age, trends.RATINGS_BY_FILM_AGE_SQL),
    "cohort_rating_cube": (cohorts.run_cohort_rating_cube, cohorts.COHORT_RATING_CUBE_SQL),
    "zip_prefix_activity": (cohorts.run_zip_prefix_activity, cohorts.ZIP_PREFIX_ACTIVITY_SQL),
    "merge_movies_job": (upkeep.run_merge_movies_job, upkeep.MERGE_MOVIES_JOB_SQL),
    "monthly_charts_job": (upkeep.run_monthly_charts_job, upkeep.MONTHLY_CHARTS_JOB_SQL),
    "erase_users_job": (upkeep.run_erase_users_job, upkeep.ERASE_USERS_JOB_SQL),
    "text_index_job": (text_index.run_text_index_job, text_index.TEXT_INDEX_JOB_SQL),
    "ratings_release_job": (release.run_ratings_release_job, release.RATINGS_RELEASE_JOB_SQL),
}

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    run, sql = CASES[name]
    assert_same(run(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parameterised_catalogue_queries(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(
        catalog.run_genres_by_title_search(spark, folder, [", The", ":"]),
        folder,
        catalog.genres_by_title_search_sql([", The", ":"]),
    )
    titles = "x" + ",".join(r.title for r in catalog.run_latest_movies(spark, folder).orderBy("movie_id").limit(3).collect())
    assert_same(
        catalog.run_genres_of_titles(spark, folder, titles),
        folder,
        catalog.genres_of_titles_sql("'" + titles.replace("'", "''") + "'"),
    )
