"""Segments are checked by what they promise: hardly anyone is nearer to another segment's mean."""

import os
from collections import Counter

import numpy as np
import pytest

from marquee.operators.clustering import settled_clusters
from marquee.plans import segments
from oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_genre_shares_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("ratings", "movies")]
    assert_same(segments.genre_shares(*tables), folder, segments.GENRE_SHARES_SQL)


def misplaced(profiles, cluster):
    """The share of rows that are nearer to another cluster's mean than to their own."""
    found = np.unique(cluster)
    means = np.array([profiles[cluster == c].mean(axis=0) for c in found])
    distance = ((profiles[:, None] - means) ** 2).sum(axis=2)
    own = distance[np.arange(len(cluster)), np.searchsorted(found, cluster)]
    return (distance.min(axis=1) < own - 1e-9).mean()


@pytest.mark.parametrize("scale, k", [("sf0.001", 8), ("odd", 3), ("sf0.01", 8)])
def test_users_are_nearest_to_their_segment(spark, scale, k):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, shares = duck(folder, segments.GENRE_SHARES_SQL)
    users, genres = sorted({u for u, _, _ in shares}), sorted({g for _, g, _ in shares})
    profiles = np.zeros((len(users), len(genres)))
    for user, genre, share in shares:
        profiles[np.searchsorted(users, user), genres.index(genre)] = share
    found = dict(map(tuple, segments.run_rater_segments(spark, folder, k).collect()))
    assert sorted(found) == users and set(found.values()) == set(range(k))
    assert misplaced(profiles, np.array([found[u] for u in users])) <= 0.002


def test_fewer_profiles_than_clusters(spark):
    rows = [(i, 0, 1.0) for i in range(50)] + [(i, p, 0.5) for i in range(50, 60) for p in (1, 3)]
    shares = spark.createDataFrame(rows, "id long, place int, share double")
    assert sorted(Counter(r.cluster for r in settled_clusters(shares, 5).collect()).values()) == [10, 50]
    assert settled_clusters(shares.limit(0), 5).count() == 0


def test_rare_profiles_get_clusters_of_their_own(spark):
    # The few different profiles are easily missed when the first centres are drawn.
    rows = [(i, 0, 1.0) for i in range(5000)] + [(5000 + p, p, 1.0) for p in range(1, 4)]
    found = settled_clusters(spark.createDataFrame(rows, "id long, place int, share double").repartition(5), 4).collect()
    assert sorted(Counter(r.cluster for r in found).values()) == [1, 1, 1, 5000]
