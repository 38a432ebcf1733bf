"""The conversation trie against one built turn by turn, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from gastoflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def plain(rows, without_turns=()):
    told = defaultdict(list, {c: [] for c in without_turns})
    for conv, turn, role, text, *_ in rows:
        told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(turns)] for c, turns in told.items()}
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = sum(n for n, _ in below) or 1, own + sum(s for _, s in below)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *sums[node],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(told[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def some_conversations():
    rng, rows = random.Random(6), []
    stems = [[(rng.choice(["user", "assistant"]), f"turn {i} of {s}") for i in range(14)] for s in range(3)]
    for conv in range(-20, 200):
        turns = stems[rng.choice([0, 0, 0, 1, 2])][:rng.randrange(1, 14)]
        turns += [(rng.choice(["user", None]), rng.choice(["yes", "no", "", None])) for _ in range(rng.choice([0, 0, 1, 6]))]
        rows += [(conv * 1000, i if i else None, role, text) for i, (role, text) in enumerate(turns)]
    rows += rows[:9] + [(7, 1, "user", "b"), (7, 1, "user", "a"), (8, 1, "user", "a"), (8, 1, "user", "b")]
    rng.shuffle(rows)
    return [(*row, "clash", "clash") for row in rows]


@pytest.mark.parametrize("block", [1, 4, 50])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    rows = some_conversations()
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(5, 1, "user", "hello", "", "")]
    more = spark.createDataFrame([(3,), (5,), (11,)], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), more).collect()
    assert {tuple(r) for r in got} == plain(rows, (3, 11))
    only = trie.prefix_trie(spark.createDataFrame([], SCHEMA), more).collect()
    assert {tuple(r) for r in only} == plain([], (3, 5, 11))
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
