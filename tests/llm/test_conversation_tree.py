"""The tree of shared beginnings, compared with a plain version on made-up conversations."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm.conversation_tree import conversation_tree, find_close

TURNS = "conv_id long, turn int, role string, text string"


def plain_tree(conversations):
    """The expected rows, from every beginning of every conversation (id: its (role, text) turns)."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append(
            (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node],
             saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(rows, key=repr)


def tree_rows(found):
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("turns_per_shard", [1_000_000, 40, 1])
def test_tree_equals_plain_version(spark, turns_per_shard):
    rng = np.random.default_rng(turns_per_shard)
    made_up = {c * 7: [("ab"[i % 2], "xé" * int(rng.integers(0, 3))) for i in range(rng.integers(0, 7))] for c in range(200)}
    # A third of the conversations are copies of one, and one is very long.
    made_up |= {c * 7: [("a", "same"), ("b", "")] for c in range(200, 300)} | {5: [("a", "same")] * 3000}
    rows = [(c, i or None, role, text or None) for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in made_up] * 2, "conv_id long")
    assert tree_rows(conversation_tree(turns, ids, turns_per_shard=turns_per_shard)) == plain_tree(made_up)


def test_odd_turns(spark):
    rows = [(1, 1, "b", "two"), (1, None, "a", "one"), (2, 5, "a", "one"), (None, 0, "a", "one"), (3, 1, None, None), (3, 1, None, None)]
    turns = spark.createDataFrame([(*r, "x", 3) for r in rows], TURNS + ", node string, n long")
    expected = {1: [("a", "one"), ("b", "two")], 2: [("a", "one")], 3: [("", ""), ("", "")]}
    assert tree_rows(conversation_tree(turns)) == plain_tree(expected)
    saved = {(r.conv_id, r.depth): r.saved_tokens for r in conversation_tree(turns, tokens="n").collect()}
    assert saved[1, 0] == saved[1, 1] == 3 and saved[1, 2] == 0
    assert tree_rows(conversation_tree(turns.limit(0))) == []


@pytest.mark.parametrize("n", [1, 40, 500, 5000])
def test_closing_parentheses(n):
    rng, signs, height = np.random.default_rng(n), [1], 1
    while len(signs) < 2 * n:
        opens = signs.count(1) < n and (height == 1 or rng.random() < 0.55)
        signs.append(1 if opens else -1)
        height += signs[-1]
    waiting, partner = [], {}
    for place, sign in enumerate(signs):
        if sign == 1:
            waiting.append(place)
        else:
            partner[waiting.pop()] = place
    opens = np.flatnonzero(np.array(signs) == 1)
    assert find_close(np.cumsum(signs), opens).tolist() == [partner[p] for p in opens.tolist()]
