"""Blocked matrix operators against brute force on small made-up matrices, with blocks
small enough that every path (several blocks, several chunks, a block with itself) runs."""

import itertools
import os
import random

import numpy as np
import pytest
from marquee.plans import movies
from oracle import assert_same


def _rated(seed, n_users, n_items):
    rnd = random.Random(seed)
    rows = []
    for u in range(1, n_users + 1):
        # User 1 rates nearly everything, like a very heavy rater; repeats are included.
        count = n_items - 1 if u == 1 else rnd.randint(0, 6)
        for i in rnd.sample(range(1, n_items + 1), count):
            rows.append((u, i))
            if rnd.random() < 0.1:
                rows.append((u, i))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_movie_pair_co_raters_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(movies.run_movie_pair_co_raters(spark, folder), folder, movies.MOVIE_PAIR_CO_RATERS_SQL)
