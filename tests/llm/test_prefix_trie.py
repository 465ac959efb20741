"""The prefix trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchside.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def dictionary(conversations):
    """Every node's row, from all members of every prefix."""
    paths = [(c, [((t or {}).get("role") or "", (t or {}).get("text") or "") for t in turns or []]) for c, turns in conversations]
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths:
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, own in members.items():
        ids = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(own), children[node], leaves[node], saved[node])
        rows.append((min(own), len(node), parent, *counts, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=repr)


def turn(role, text):
    return {"role": role, "text": text}


@pytest.mark.parametrize("large,together", [(1_000, 50_000), (2, 2)])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, large, together):
    monkeypatch.setattr(prefix_trie, "LARGE_NODE", large)
    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", 20 * together)
    monkeypatch.setattr(prefix_trie, "ENDS_TOGETHER", together)
    draw = random.Random(3)
    # Made-up turns: few different ones, so that many conversations share a start.
    rows = [(i, [turn(draw.choice(["user", "system"]), draw.choice(["a", "é", "x" * 3000])) for _ in range(draw.randrange(5))]) for i in range(80)]
    rows += [(100 + i, [turn("user", "often")] * 3) for i in range(40)]
    rows += [(200, None), (201, []), (202, [None, turn(None, None)]), (203, [turn("us", "er")]), (204, [turn("use", "r")])]
    rows += [(205, [turn("user", str(i)) for i in range(300)]), (7, rows[7][1])]
    found = prefix_trie.prefix_nodes(spark.createDataFrame([(*row, "") for row in rows], SCHEMA)).collect()
    assert sorted((tuple(row) for row in found), key=repr) == dictionary(rows)


def test_rows_without_id_are_left_out_and_empty_tables_have_no_nodes(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([(None, [turn("user", "a")], "")], SCHEMA)).count() == 0
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    slots = prefix_trie.PerfectHash(keys[:4000])
    assert sorted(slots.slots(keys[:4000]).tolist()) == list(range(4000))
    assert (slots.slots(keys[4000:]) == -1).all()
