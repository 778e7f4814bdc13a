"""The tree of shared beginnings against all beginnings of all conversations in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kpiforge.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(set), defaultdict(set)
    for key, turns in conversations.items():
        ends[tuple(turns)].add(key)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[child] for child in below)
    return sorted(((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, own in members.items()), key=repr)


def invented_conversations():
    """Made-up turns: a few beginnings shared by very many, equal conversations, one long one, none at all."""
    draw, out = random.Random(1), {}
    texts = ["hello", "", "é", "how are you?", "fine", "a" * 50, None]
    for key in range(300):
        out[key * 7 % 1000] = [(draw.choice(["user", "bot", None]), draw.choice(texts[:draw.randint(1, 7)]))
                               for _ in range(draw.choice([0, 1, 2, 3, 5]))]
    for key in range(2000, 2120):
        out[key] = [("user", "hello"), ("bot", "again")]
    out[5000] = [("user", "hello")] * 300
    out[5001] = [("user", "hello")] * 299
    return out


@pytest.mark.parametrize("rows,parts", [(50_000, 1), (50_000, 5), (7, 3), (1, 2)])
def test_tree_equals_all_beginnings(spark, monkeypatch, rows, parts):
    # Few rows per run, so that nodes go on over many runs and shards.
    monkeypatch.setattr(prefixes, "RUN_ROWS", rows)
    made = invented_conversations()
    turns = [(key, n if n else None, *turn, "x") for key, own in made.items() for n, turn in enumerate(own)]
    random.Random(2).shuffle(turns)
    turns.append((None, 1, "user", "lost", "x"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = prefixes.prefix_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(key,) for key in made], "conv_id long"))
        got = sorted(map(tuple, found.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == expected({key: [(role or "", text or "") for role, text in own] for key, own in made.items()})


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_tree(none).isEmpty()
    empty = prefixes.prefix_tree(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in empty] == expected({2: [], 3: []})


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    found = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == expected({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_tree_is_balanced():
    tree, count = prefixes._Tree(), 1023
    for at in prefixes.middle_first(count):
        tree.insert([at + 1])
    deepest, level = 0, [tree.down[0]]
    while level:
        deepest += 1
        level = [n for node in level for n in (tree.less[node], tree.more[node]) if n]
    assert deepest == 10
