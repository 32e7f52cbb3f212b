import hashlib
import random
from collections import defaultdict

import pytest

from tollgate.llm import prefix_trie as pt

TURNS = "conv_id long, turn int, role string, text string, depth int, path string"


def by_hand(conversations: dict[int, tuple]) -> set:
    members, kids, saved, leaves = (defaultdict(t) for t in (list, set, int, int))
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                kids[turns[: d - 1]].add(turns[:d])
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in kids
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    last = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(kids.get(node, ())), leaves[node], saved[node],
             hashlib.sha256(last(node).encode()).hexdigest()) for node, m in members.items()}


def conversations():
    """Made up: shared beginnings, many copies, one long conversation and some without turns."""
    rng = random.Random(3)
    said = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "héllo 😀"), ("user", "hi there")]
    out = {c: tuple(rng.choice(said) for _ in range(rng.randrange(6))) for c in range(-5, 300)}
    out |= {c: (said[0], said[3]) for c in range(5000, 15000, 40)}
    return out | {400: tuple(said[i % 5] for i in range(1200))}


@pytest.mark.parametrize("shard, bits", [(1 << 14, 12), (9, 3)])
def test_equals_counting_all_prefixes(spark, monkeypatch, shard, bits):
    monkeypatch.setattr(pt, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(pt, "ID_RANGE_BITS", bits)
    given = conversations()
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, "clash") for c, turns in given.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nowhere", 1, "")], TURNS).repartition(6)
    got = pt.prefix_trie(turns, spark.createDataFrame([(c,) for c in given], "conv_id long")).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == by_hand(given)


def test_no_conversations(spark):
    assert pt.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_only_conversations_without_turns(spark):
    got = pt.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(7,), (30,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,30").hexdigest())]
