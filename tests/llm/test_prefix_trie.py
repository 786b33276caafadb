"""The trie of shared openings against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from deflator.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, ids):
    """Every distinct sequence of first turns, with the totals of its subtree."""
    turns = defaultdict(list)
    for conv_id, place, role, text in rows:
        turns[conv_id].append((-1 if place is None else place, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(turns[c])) for c in set(ids)}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == node)
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(n[:-1] == node for n in below if n != node),
                 sum(not any(m[:-1] == n for m in below if m) for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie(spark, rows, ids):
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, place int, role string, text string, path int, node string")
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_every_node_equals_brute_force(spark):
    r = random.Random(3)
    rows, ids = [], list(range(100, 190)) + [100, 101, 5]
    for conv_id in range(100, 185):
        for place in range(r.choice([0, 1, 3, 5, 9, 17])):
            rows.append((conv_id, place or None, r.choice(["user", "user", None]), r.choice(["yes", "yes", "yes", "no, é", None, ""])))
    rows += [(5, i, "user", "yes") for i in range(300)]
    assert trie(spark, rows, ids) == brute_force(rows, ids)


def test_equal_conversations_and_repeated_rows(spark):
    rows = [(c, place, "user", text) for c in range(40) for place, text in [(0, "a"), (0, "a"), (1, "b" * 5000)]]
    assert trie(spark, rows, range(40)) == brute_force(rows, range(40))


def test_only_empty_or_no_conversations(spark):
    assert trie(spark, [], [3, 4]) == brute_force([], [3, 4])
    assert trie(spark, [], []) == set()
