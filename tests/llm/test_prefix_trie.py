"""The prefix trie against one built from plain dictionaries, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lexiscope.llm.prefix_trie import prefix_trie

RANDOM = random.Random(13)
ROLES = ["user", "assistant", None]
SHORT = ["hi", "hello", "", None, "äöü", "what now"]

CHATS = {k: [(RANDOM.choice(ROLES), RANDOM.choice(SHORT)) for _ in range(RANDOM.choice([0, 1, 2, 3, 5]))] for k in range(150)}
CHATS |= {k: [("user", "same start")] + [("assistant", "same reply")] * (k % 3) for k in range(200, 260)}
CHATS |= {k: [("user", "a copy"), ("assistant", "of a chat")] for k in range(300, 340)}
CHATS |= {400: [("user", str(k)) for k in range(500)], 401: [("user", str(k)) for k in range(400)]}


def expected(chats):
    members = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        path = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append((conv_id, len(path) == d))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) if below else 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c, ends in members[path] if ends)
        rows.add((members[path][0][0], len(path), members[path[:-1]][0][0] if path else None, len(members[path]), len(below),
                  leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_size", [1, 7, 4096])
def test_agrees_with_plain_dictionaries(spark, shard_size):
    rows = [(c, k if k else None, r, t, "x") for c, turns in CHATS.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in CHATS], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, shard_size).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(CHATS)


def test_repeated_rows_and_no_conversations(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()}
    assert got == {(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 0)}
    assert prefix_trie(turns.filter("conv_id < 0")).count() == 0
