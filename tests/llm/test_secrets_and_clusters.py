"""Secret scan and centroid clustering, compared with plain versions on made-up rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import centroid_clustering, secret_scan

# Every credential here is made up for the tests.
KEY = "q7Zp4LxV9sTb2KdR8mWc5NfY1hGj"
PLAIN = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
)


def test_known_forms_equal_plain_patterns():
    rng = np.random.default_rng(4)
    pieces = ["Token", "API_key", "password", "'", '"', " ", "=", ":", "abc", "é", "7f3a9b0c", "AKIA", "ABCDEF12", "\n", "+/.", "\u212a"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 25))) for _ in range(4000)] + [None, ""]
    for text, found in zip(texts, secret_scan.SecretFinder()(pa.array(texts)), strict=True):
        wanted = [(m.start(), kind, m.end()) for kind, (p, valid) in enumerate(PLAIN) for m in p.finditer(text or "") if valid(m)]
        assert [s for s in found if s[1] < 3] == sorted(wanted), text


def test_window_entropy_equals_counting():
    characters = np.random.default_rng(1).integers(0, 9, 300).astype(np.uint8)
    found = secret_scan.window_entropy(characters, 20)
    for last in range(19, 300):
        share = np.unique(characters[last - 19 : last + 1], return_counts=True)[1] / 20
        assert found[last] == pytest.approx(-(share * np.log2(share)).sum())


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"Grüße: {KEY} is the key", [KEY]),
        (f"{KEY}", [KEY]),
        ("x" * 100_000 + KEY, ["x" * 100_000 + KEY]),
        (f"see https://example.org/files/{KEY}", []),
        (f"integrity sha256-{KEY}", []),
        ("id 3f2b8c1e-9a4d-4e6f-b7c0-5d1e2f3a4b6c", []),
        ("the internationalisation_of_documentation", []),
        ("no ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456", []),
        ("9F8E7D6C5B4A39281706F5E4D3C2B1A0", ["9F8E7D6C5B4A39281706F5E4D3C2B1A0"]),
    ],
)
def test_random_strings_without_a_known_form(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(secret_scan.secret_spans(F.col("text")).alias("s")).first()
    assert [text[s.start : s.end] for s in row.s] == expected
    assert all(s.kind == "entropy" for s in row.s)


def test_secrets_of_neighbouring_texts_stay_apart(spark):
    rows = [(1, KEY[:14]), (2, KEY[14:]), (3, None), (4, f"token={KEY} AKIAQWERTYUIOPASDF"), (5, "")]
    docs = spark.createDataFrame(rows, "id int, text string").coalesce(1)
    found = docs.select("id", secret_scan.without_secrets(F.col("text"), secret_scan.secret_spans(F.col("text"))).alias("t"))
    assert dict(map(tuple, found.collect())) == {1: KEY[:14], 2: KEY[14:], 3: None, 4: "[secret] [secret]", 5: ""}


def plain_clusters(vectors, k, rounds):
    ids, x = [i for i, _ in vectors], np.array([v for _, v in vectors])
    order = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"2:{ids[j]}".encode()).hexdigest(), x[j].tolist()))
    centroids = x[order[:k]].copy()
    for left in range(rounds, -1, -1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        label = distances.argmin(axis=1)
        for c in set(label) if left else ():
            centroids[c] = x[label == c].sum(axis=0) // (label == c).sum()
    return sorted((i, int(c), int(d)) for i, c, d in zip(ids, label, distances.min(axis=1)))


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters_equal_a_plain_k_means(spark, k):
    rng = np.random.default_rng(k)
    # A third of the vectors are copies of one, and small numbers make many ties.
    vectors = [(i, [1, -1, 0, 2] if i % 3 == 0 else rng.integers(-3, 4, 4).tolist()) for i in range(300)]
    vectors += vectors[:5]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(7)
    found = centroid_clustering.cluster_vectors(table, k, rounds=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == plain_clusters(vectors, k, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)


def test_search_is_exact_for_large_components():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-(2**26), 2**26, (500, 8)) // rng.choice([1, 2**20], (500, 1))
    label, distance = centroid_clustering.NearestCentroid(vectors[:60])(vectors)
    every = ((vectors[:, None] - vectors[:60]) ** 2).sum(axis=2)
    assert (label == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], "vec_id long, cluster int, vector array<long>")
    assert centroid_clustering.cluster_vectors(empty).collect() == []
