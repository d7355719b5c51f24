"""The conversation trie against a plain one, on invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitchside.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, k1 int"


def plain_trie(turns, ids):
    """Every node's row, by listing all first d turns of each conversation."""
    paths = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: [(r, t) for _, r, t in sorted(paths[c])] for c in {*paths, *ids}}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1].split()) if node else 0
    return sorted(
        (of[0], len(n), members[n[:-1]][0] if n else -1, len(of), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in of if len(paths[c]) == len(n)).encode()).hexdigest())
        for n, of in members.items()
    )


def found(spark, turns, ids=()):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    extra = spark.createDataFrame([(c,) for c in ids], "conv_id bigint") if ids else None
    return sorted(tuple(-1 if v is None else v for v in r) for r in ct.shared_openings(table, extra).collect())


def invented(n, seed=3):
    """Made-up chats of few different turns, so that many openings are shared."""
    rng, turns = random.Random(seed), []
    for conv in range(n):
        for turn in range(rng.choice([0, 1, 3, 6, 6])):
            turns.append((conv * 3, turn, rng.choice("ua"), "well " * rng.choice([0, 1, 1, 2])))
    return turns


def test_nodes_equal_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(ct, "FANOUT", 4)
    monkeypatch.setattr(ct, "IDS_PER_PIECE", 3)
    turns = invented(120)
    assert found(spark, turns, [0, 3, 1000]) == plain_trie(turns, [0, 3, 1000])


@pytest.mark.parametrize(
    "turns",
    [
        [(1, None, None, None), (1, 0, "u", "a b"), (2, None, "", ""), (2, 5, "u", "a b"), (None, 1, "u", "lost")],
        [(7, 0, "u", "again"), (7, 0, "u", "again"), (8, 0, "u", "again")],
        [(1, 0, "u", "long " * 20_000), (2, 0, "u", "long " * 20_000)],
        [(1, k, "u", "deep") for k in range(300)],
        [],
    ],
    ids=["nulls", "repeated rows", "long texts", "one long conversation", "no rows"],
)
def test_odd_conversations(spark, turns):
    assert found(spark, turns) == plain_trie(turns, [])


def test_a_queue_gives_items_in_order_through_its_runs():
    rng, queue, plain = random.Random(1), ct.SpillingQueue(limit=5), []
    for _ in range(500):
        if plain and rng.random() < 0.4:
            plain.sort()
            assert queue.first() == plain[0] and queue.pop() == plain.pop(0)
        else:
            plain.append((rng.randrange(50), rng.randrange(50)))
            queue.push(plain[-1])
    assert [queue.pop() for _ in plain] == sorted(plain) and queue.first() is None and queue.spilled > 10
