"""The prefix trie against one built from whole conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lakeforge.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def slow_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    found = Counter()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        text = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        found[len(node), min(own), parent, len(own), children, sum(n not in parents for n in below), saved, hashlib.sha256(text.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("shard_turns", [15, 90, 100_000])
def test_trie(spark, shard_turns):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hello", "tell me  more", "", "é ok\tso"]))
    conversations = {i * 7 - 50: [turn() for _ in range(rng.choice([1, 2, 3, 4, 9]))] for i in range(150)}
    opening = [("user", "a very common opening")] * 4
    conversations |= {2000 + i: opening + [turn() for _ in range(i % 3)] for i in range(60)}
    conversations |= {3000 + i: opening for i in range(40)} | {9: [], -70: []}
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns=shard_turns)
    assert Counter(map(tuple, got.collect())) == slow_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "a", "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "b", "x"), (2, 5, "user", "a", None), (None, 0, "user", "a", "x")]
    got = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.least, r.members, r.children) for r in got) == [(0, 1, 3, 1), (1, 1, 3, 1), (2, 1, 1, 1), (3, 1, 1, 0)]
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
