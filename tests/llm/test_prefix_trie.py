"""The conversation trie against a brute-force one; all turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tidewater.llm import prefix_trie
from tidewater.llm.digests import with_ending_digests


def brute_force(conversations: dict[int, tuple]) -> set[tuple]:
    """All nodes from every prefix of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    nodes = set()
    for node, convs in members.items():
        children = [m for m in below(node) if len(m) == len(node) + 1]
        leaves = sum(not any(len(e) == len(m) + 1 for e in below(m)) for m in below(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(node) if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        nodes.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                   sha256(ends.encode()).hexdigest()))
    return nodes


def nodes_of(rows, ids, spark):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, keys string")
    conversations = prefix_trie.encode(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    nodes = with_ending_digests(prefix_trie.build(conversations), conversations).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return [tuple(r) for r in nodes.collect()]


@pytest.mark.parametrize("range_turns", [3, 60, 10**6])
def test_nodes_equal_brute_force(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    draw = random.Random(range_turns)
    said = ["", "é", "no", "yes, well"]
    # Few different turns, so that conversations share openings, repeat and end inside others; some have no turns.
    found = {c: tuple((draw.choice("ua"), draw.choice(said)) for _ in range(draw.choice([0, 1, 2, 2, 3, 4, 9]))) for c in range(70)}
    found |= {5000 + c: (("u", "no"), ("a", "é")) for c in range(40)}
    rows = [(c, i, *t, "x") for c, turns in found.items() for i, t in enumerate(turns)]
    draw.shuffle(rows)
    nodes = nodes_of(rows, list(found), spark)
    assert len(nodes) == len(set(nodes)) and set(nodes) == brute_force(found)


def test_odd_rows_have_a_place(spark):
    rows = [(1, None, None, "b", "x"), (1, 0, "u", None, "x"), (2, 5, "", "b", "x"), (None, 0, "u", "lost", "x"), (2, 7, "u", "", "x"),
            (3, 0, "u", "c", "x"), (3, 0, "u", "c", "x")]
    b, e, c = ("", "b"), ("u", ""), ("u", "c")
    assert set(nodes_of(rows, [1, 2], spark)) == brute_force({1: (b, e), 2: (b, e), 3: (c, c)})
    assert nodes_of([], [], spark) == []
