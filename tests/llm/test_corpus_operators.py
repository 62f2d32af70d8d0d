"""Operators that bring rows together, against brute force on small made-up rows."""

import os
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import chat, jaccard_join, mixture, vector_search
from oracle import assert_same

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_near_duplicates_equal_brute_force(spark, block_rows):
    rng = random.Random(4)
    texts = [None, "", "  ", "one two", "One\ttwo", "three"]
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randrange(30)) for _ in range(60)]
        for _ in range(6):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.02 else "new" + str(rng.randrange(99)) for w in words]
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = jaccard_join.similar_documents(docs, words=4, percent=85, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == [(i, len(s), parent[i]) for i, s in enumerate(sets)]


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string, gram long, n long, room string"
    assert jaccard_join.similar_documents(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g"
    rows = [(1, None, 1, 1, "x"), (2, "", 1, 1, "x"), (3, text, 1, 1, "x"), (4, text, 1, 1, "x"), (4, text, 1, 1, "x")]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1), (2, 0, 2), (3, 3, 3), (4, 3, 3), (4, 3, 3)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(60)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4), (104, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", vector_search.quantised("v").alias("vector"))
    found = vector_search.top_k_search(table.where("id % 10 = 0"), table, k=7, block_rows=2, shard_rows=9)
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.query_id].append((-r.score, r.vec_id))
    for i, v in rows[:60:10]:
        scores = sorted((-sum(int(1024 * a) * int(1024 * b) for a, b in zip(v, w)), j) for j, w in rows[:60] if j != i)
        assert got.pop(i) == scores[:7]
    assert not got


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_conversations_match_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(chat.run_chat_formatting(spark, folder), folder, chat.CHAT_FORMATTING_SQL)


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "hi")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.n_turns) for r in found.collect()) == [(2, 3), (5, 1)]


def test_raked_weights_meet_all_targets(spark):
    cells = [("a", "x", 100), ("a", "y", 20), ("b", "x", 10), ("b", "y", 70)]
    table = spark.createDataFrame(cells, "source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 0.3), ("b", 0.7)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "lang string, share double"),
    }
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir("/tmp")
    weighted = mixture.raked_weights(table, targets, sweeps=20).collect()
    mass = defaultdict(float)
    for r in weighted:
        mass[r.source] += r.weight * r.tokens
        mass[r.lang] += r.weight * r.tokens
    assert {k: round(v, 3) for k, v in mass.items()} == {"a": 0.3, "b": 0.7, "x": 0.6, "y": 0.4}


def test_ngrams_of_many_documents_are_looked_up_together(monkeypatch):
    # Made-up texts, with a null, empty ones and one shorter than a run of words.
    texts = [None, "", "a b", *(" ".join(f"w{(i * j) % 17}" for j in range(30)) for i in range(40)), " "]
    known = np.unique(np.concatenate(list(jaccard_join.shingle_sets(pa.array(texts), 3, jaccard_join.WordHasher()))))[::3]
    common = SimpleNamespace(value=(known, np.arange(1, len(known) + 1)))
    lookups, find = [], jaccard_join.KeyTable.find

    def noted(table, keys):
        lookups.append(len(keys))
        return find(table, keys)

    def described(size):
        batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(size)
        return [row for batch in jaccard_join._describe(3, 80, common, iter(batches)) for row in batch.to_pylist()]

    alone = described(1)
    monkeypatch.setattr(jaccard_join.KeyTable, "find", noted)
    assert described(len(texts)) == alone and len(lookups) == 1
    monkeypatch.setattr(jaccard_join, "_GRAMS_AT_ONCE", 50)
    assert described(len(texts)) == alone and [row["n"] for row in alone][:3] == [0, 0, 1]
