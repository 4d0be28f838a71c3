"""The trie of conversation openings against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, here string"


def trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in filter(None, members):
        children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(x) for x in sorted(members[node]) if conversations[x] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_plain_trie(spark):
    # Chat turns made up for the test: shared openings of all lengths, copies, and one long conversation.
    random.seed(3)
    base = [(random.choice(["user", "assistant"]), random.choice(["", "é", "hello", "more words"])) for _ in range(40)]
    conversations = {i * 5000: tuple(base[: i % 12] + [("user", random.choice("abc"))] * (i % 3)) for i in range(1, 60)}
    conversations |= {-7: tuple(base), 7: (), 8: (("", ""),), 9: (("", ""), ("user", "x"))}
    rows = [(c, t if t else None, role or None, text or None, "kept") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", None)], SCHEMA)
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(got) == len(trie(conversations)) and {tuple(x) for x in got} == trie(conversations)


def test_equal_numbers_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "b", "x", ""), (1, 0, "a", "y", ""), (2, 5, "a", "y", ""), (2, 6, "b", "x", "")], SCHEMA)
    assert prefix_trie(turns).where("depth = 2").select("conv_id", "n_convs").collect() == [(1, 2)]
    assert prefix_trie(turns.limit(0)).count() == 0
