"""The prefix trie against one built turn by turn."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np

from daybook.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth long, node string"


def nodes_of(conversations):
    """Rows of the trie of conversations by id, each a list of turns."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = [(role or "", text or "") for role, text in conversations[c]]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[k] for k in children[path]) if children[path] else 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[k] for k in children[path])
    rows = []
    for path, of in members.items():
        ends = ",".join(str(c) for c, n in of if n == len(path))
        parent = members[path[:-1]][0][0] if path else None
        rows.append((of[0][0], len(path), parent, len(of), len(children[path]), leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_equals_a_trie_built_turn_by_turn(spark):
    # Made-up turns from a small alphabet, so that many conversations share beginnings.
    random = Random(3)
    turns = [("user", "é"), ("user", "why"), ("assistant", "so"), (None, "so"), ("user", None), ("user", "")]
    made = {c: [random.choice(turns) for _ in range(random.randint(0, 6))] for c in range(300)}
    made |= {c: [("user", "hello")] for c in range(1000, 1200)}
    made[5000] = [("user", str(k)) for k in range(700)]
    docs = spark.createDataFrame([(c, t, 1, "x") for c, t in made.items()], SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in prefix_trie(docs).collect()), key=str) == nodes_of(made)


def test_odd_rows(spark):
    rows = [(7, None, 0, ""), (7, [("a", "b")], 0, ""), (None, [("a", "c")], 0, ""), (8, [None], 0, "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=str) == nodes_of({7: [("a", "b")], 8: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 16), np.uint8).view("V16").ravel()
    table = SlotTable(np.concatenate([digests, digests[:100]]))
    assert sorted(table[digests].tolist()) == list(range(5000))
    try:
        table[np.zeros(16, np.uint8).view("V16")]
    except KeyError:
        return
    raise AssertionError("an unknown digest got a slot")
