"""The prefix tree against one built from all openings, on small invented conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from barlytics.llm.conversation_tree import conversation_tree, ordered_turns

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i, n in sorted(members[node]) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        row = (min(members[node])[0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node])
        rows.append((*row, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_tree(spark):
    rng = random.Random(3)
    # Invented turns: few different ones, so that many conversations open alike; some have none.
    choices = [("user", "hé"), ("user", ""), ("assistant", "yes"), ("assistant", "no " * 50)]
    conversations = [(i * 997, rng.choices(choices, k=rng.choice([0, 1, 2, 3, 4, 9]))) for i in range(-3, 150)]
    conversations += [(10**6 + i, choices[:2]) for i in range(300)]
    long = [("user", f"turn {k}") for k in range(36)]
    conversations += [(2 * 10**6 + k, [*long[:k], *choices[:2], *long[:30]]) for k in (0, 0, 14, 15, 16, 17, 18, 33)]
    conversations += [(3 * 10**6 + k, long[:k]) for k in (16, 17, 18, 36)]
    tree = conversation_tree(spark.createDataFrame(conversations, SCHEMA).repartition(5))
    assert sorted((tuple(r) for r in tree.collect()), key=str) == expected_nodes(conversations)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ordered_turns(spark):
    schema = "conv_id long, turn long, role string, text string, turns string"
    # Invented turns with repeated, missing and NULL parts.
    rows = [(1, 2, "b", "x", ""), (1, None, None, None, ""), (1, 2, "a", "y", ""), (1, 2, "a", "y", ""), (2, 0, "u", None, ""), (None, 0, "u", "z", "")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("u", "")]}
