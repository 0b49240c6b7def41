"""Nodes of shared conversation beginnings against brute force, on made-up conversations."""

import hashlib
import random

import numpy as np
import pytest

from tillstar.llm import prefix_tries
from tillstar.session import ship_package

TURNS = "conv_id long, turn long, role string, text string, parent string"


def brute_force(conversations):
    """``conversations``: turns (role, text) by id."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = {}
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        children = sum(len(x) == len(node) + 1 for x in below)
        above = min(members[node[:-1]]) if node else None
        key = (min(ids), len(node), above, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        out[node] = key
    return sorted(out.values(), key=str)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bü", "𝄞 long text"]))
    some = {i: [turn() for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for i in range(400)}
    some |= {1000 + i: some[5][:2] + [("user", str(i))] for i in range(60)}  # many ways to go on
    some |= {2000 + i: [("user", "same")] * 3 for i in range(100)}  # many equal conversations
    return some | {3000: [("user", "x")] * 200, -7: [("", "")]}


@pytest.mark.parametrize("partitions", [1, 40])
def test_nodes_match_brute_force(spark, conversations, partitions):
    ship_package(spark)
    rows = [(i, n or None, r or None, t or None, "kept out") for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", ""))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = prefix_tries.prefix_nodes(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((tuple(r) for r in got), key=str) == brute_force(conversations)


def test_no_conversations_have_no_root(spark):
    ship_package(spark)
    assert prefix_tries.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_double_array_finds_what_was_packed():
    rng = random.Random(4)
    paths = sorted({tuple(rng.randrange(90) for _ in range(rng.randint(0, 4))) for _ in range(3000)})
    length = np.array([len(p) for p in paths])
    trie = prefix_tries.pack(np.array([t for p in paths for t in p]), np.cumsum(length) - length, length)
    known = {p[:d] for p in paths for d in range(len(p) + 1)}
    for path in known:
        state = np.zeros(1, np.int64)
        for t in path:
            state = trie.step(state, np.array([t]))
        assert state[0] >= 0
        if len(path) < 2:
            below = np.flatnonzero(trie.step(np.repeat(state, 90), np.arange(90)) >= 0)
            assert set(below.tolist()) == {p[-1] for p in known if len(p) == len(path) + 1 and p[:-1] == path}
