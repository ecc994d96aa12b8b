"""Parentheses and tries of made-up conversations against plain versions."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlake.llm import prefix_trie
from ledgerlake.llm.parentheses import Parentheses


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(1)
    for size in [1, 2, 3, 40, 700, 5000, 5000]:
        opening, stack, close, depth = [True], [0], {}, rng.choice([0.5, 0.9])
        while stack:
            if size > sum(opening) and rng.random() < depth:
                stack.append(len(opening))
                opening.append(True)
            elif size <= sum(opening) or len(stack) > 1:
                close[stack.pop()] = len(opening)
                opening.append(False)
        tree = Parentheses(np.array(opening))
        assert dict(zip(tree.at.tolist(), tree.find_close(tree.at).tolist())) == close
        assert tree.is_leaf.tolist() == [close[i] == i + 1 for i in tree.at]


def plain_trie(said):
    """The nodes of {conv_id: [(role, text), ...]}, each worked out from all conversations."""
    starts = {tuple(s[:d]) for s in said.values() for d in range(len(s) + 1)}
    members = {p: sorted(c for c, s in said.items() if tuple(s[:len(p)]) == p) for p in starts}
    rows = []
    for p in starts:
        below = [q for q in starts if q[:len(p)] == p]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = ",".join(str(c) for c in members[p] if len(said[c]) == len(p))
        rows.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]),
                     sum(len(q) == len(p) + 1 for q in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 12, 1 << 18])
def test_trie_matches_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng, said = random.Random(2), {}
    for c in range(-5, 150):  # turns made up for the test
        said[c] = [(rng.choice(["a", "b"]), rng.choice(["", "é", "two words"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
    said |= {c: said[3] for c in range(1000, 1050)} | {2000: [("a", "x")] * 300, 2001: [("a", "x")] * 200}
    turns = spark.createDataFrame([(c, i, *t, "clash") for c, s in said.items() for i, t in enumerate(s)],
                                  "conv_id long, turn int, role string, text string, path string")
    everyone = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = prefix_trie.prefix_trie(turns.repartition(7), everyone).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(said)


def test_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "a", "x"), (1, 0, "a", "x"), (2, 5, "", ""), (None, 0, "a", "x")],
                                  "conv_id long, turn int, role string, text string")
    said = {1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", "")]}
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == plain_trie(said)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
