"""The trie of shared openings against one built turn by turn.  All conversations are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from ledgerline.llm.prefix_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def expected(rows, more=()):
    turns = defaultdict(list)
    for c, n, role, text, *_ in rows:
        if c is not None:
            turns[c].append((n is not None, n or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()} | {c: () for c in more if c not in turns}
    members = defaultdict(list)
    for c, own in whole.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    nodes = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(1 for n in below if not any(m[: len(n)] == n and m != n for m in below))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        ends = sorted(c for c in convs if whole[c] == node)
        nodes.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, tuple(ends)))
    return nodes


def found(spark, rows, more=None, shard_turns=250_000):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    nodes, members = prefix_trie(turns, ids, shard_turns)
    ends = defaultdict(list)
    for r in members.collect():
        ends[r["path_id"]].append(r["conv_id"])
    result = [(*r[:7], tuple(sorted(ends.get(r["path_id"], [])))) for r in nodes.collect()]
    assert len(result) == len(set(result))
    digests = {r["path_id"]: r["ends_sha256"] for r in member_digests(members).collect()}
    assert digests == {p: sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for p, c in ends.items()}
    return set(result)


ODD = [
    (1, 0, "user", "Hi", "x", 1), (1, 1, "bot", "Hello", "x", 1),
    (2, None, "user", "Hi", None, None), (2, 1, "bot", "Hello", None, None), (2, 2, None, None, None, None),
    (3, 0, "user", None, "x", 1), (4, 0, "user", "", "x", 1), (5, 0, "userH", "i", "x", 1),
    (6, 7, "user", "Hi", "x", 1), (6, 7, "user", "Hi", "x", 1), (None, 0, "user", "Hi", "x", 1),
    (-7, 0, "user", "é" * 100_000, "x", 1), (8, 0, "", "", "x", 1),
]


@pytest.mark.parametrize("shard_turns", [250_000, 1])
def test_odd_rows(spark, shard_turns):
    assert found(spark, ODD, [1, 9, 10], shard_turns) == expected(ODD, [9, 10])


def test_shared_openings_over_many_shards(spark):
    rng = random.Random(5)
    rows = []
    for c in range(400):  # a third are copies of one conversation, and most share their first turns
        own = ["same"] * 6 if c % 3 == 0 else [rng.choice("ab") for _ in range(rng.randrange(7))]
        rows += [(c, n, "user", t, "x", 1) for n, t in enumerate(own)]
    assert found(spark, rows, range(400), shard_turns=40) == expected(rows, range(400))


def test_no_conversations(spark):
    assert found(spark, []) == set()
    assert found(spark, [], [3]) == {(3, 0, None, 1, 0, 1, 0, (3,))}
