"""The prefix trie against a plain version that lists every prefix."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from panelspark.llm.prefix_trie import conversation_paths, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        nodes.add((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids),
                   sum(bool(p) and p[:-1] == prefix for p in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture
def many_ranges(spark):
    """Keep small inputs in several ranges, so that prefixes cross their edges."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_of_made_up_conversations(spark, many_ranges, seed):
    pick = random.Random(seed)
    told = {}
    for conv_id in range(0, 360, 3):
        # A third are the same conversation, others share turns or have none.
        n = pick.choice([0, 1, 2, 5])
        told[conv_id] = ([("user", "good morning to all"), ("assistant", "hello")] if pick.random() < 0.35 else
                         [(pick.choice(["user", "assistant"]), pick.choice(["a b", "a", ""])) for _ in range(n)])
    rows = [(c, i, role, text) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    paths = conversation_paths(spark.createDataFrame(rows, TURNS))
    silent = spark.createDataFrame([(c,) for c, turns in told.items() if not turns], "conv_id long")
    paths = paths.unionByName(silent.selectExpr("conv_id", "cast(array() as array<struct<key: string, words: int>>) as path"))
    found = [tuple(r) for r in prefix_nodes(paths).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_nodes(told)


def test_odd_turns(spark):
    # Made-up turns: NULLs, repeated rows, a long text and clashing columns.
    rows = [(1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "x"),
            (3, 5, "user", "word " * 30_000)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'own' as path", "1 as depth", "2 as part", "3 as key")
    told = {1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", ""), ("user", "x")], 3: [("user", "word " * 30_000)]}
    assert {tuple(r) for r in prefix_nodes(conversation_paths(turns)).collect()} == expected_nodes(told)
    assert prefix_nodes(conversation_paths(turns.limit(0))).count() == 0
