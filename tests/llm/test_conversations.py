"""The conversation trie against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reelflow.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in ids if tuple(conversations[c]) == node).encode()).hexdigest())
        for node, ids in members.items()
    }


def built(spark, conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie.describe(turns, ids).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_long_and_short_conversations_with_shared_starts(spark, monkeypatch):
    """Made-up turns; short bands and runs make several levels of the rollup meet."""
    monkeypatch.setattr(conversation_trie, "BAND", 3)
    monkeypatch.setattr(conversation_trie, "_RUN", 7)
    pick = random.Random(5)
    conversations: dict[int, list[tuple[str, str]]] = {0: [], 7: [("user", "é" * 3)] * 40}
    for conv_id in range(10, 60):
        start = conversations[pick.choice(list(conversations))]
        fresh = [(pick.choice(["user", "bot"]), "ab"[: pick.randrange(3)]) for _ in range(pick.randrange(6))]
        conversations[conv_id] = start[: pick.randrange(45)] + fresh
    assert built(spark, conversations) == plain_trie(conversations)


def test_role_and_text_are_kept_apart(spark):
    conversations = {1: [("user", "ab")], 2: [("usera", "b")], 3: [("", "ab")], 4: [("ab", "")]}
    assert len(built(spark, conversations)) == 5


def test_nulls_repeats_and_order_of_turns(spark):
    rows = [(1, 2, "a", "x"), (1, None, None, "y"), (1, 2, "a", "x"), (None, 1, "a", "z"), (-5, 1, "b", None)]
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = sorted((r.conv_id, r.position, r.chars) for r in turns.collect())
    assert found == [(-5, 1, 0), (1, 1, 1), (1, 2, 1), (1, 3, 1)]
    hashes = {r.position: (r.turn_a, r.turn_b) for r in turns.where("conv_id = 1").collect()}
    assert hashes[2] == hashes[3] != hashes[1]


@pytest.mark.parametrize("conversations", [{}, {4: []}, {4: [], -9: []}])
def test_without_turns(spark, conversations):
    assert built(spark, conversations) == plain_trie(conversations)


def test_many_conversations_that_end_at_one_node(spark):
    ids = [*range(-3, 9000, 2), 10**12]
    ends = spark.createDataFrame([(c, 2, -3) for c in ids], "conv_id long, depth long, node_conv_id long")
    want = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert [tuple(r) for r in conversation_trie.digest_members(ends).collect()] == [(-3, 2, want)]
