"""Hard negatives against a plain search over all pairs.  All vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score double, anchor long"


def expected(rows, is_anchor):
    usable = [
        (i, np.array([math.floor(256 * float(np.float32(x))) for x in v], dtype=float), label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]

    def product(a, b):
        size = min(len(a), len(b))
        return int(a[:size] @ b[:size])

    out = []
    for a, vector, label in usable:
        if is_anchor(a):
            scored = sorted((-product(vector, v), i, own) for i, v, own in usable if i != a)
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                window = [(s, i) for s, i, own in scored if own != label and 30 * -positive <= 100 * -s <= 90 * -positive]
                out += [(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(window[:10], 1)]
    return sorted(out)


def found(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect()))


def test_equals_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + rng.normal(size=8) / 3).tolist(), int(rng.integers(3)), 0.0, i) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3, 0.0, i) for i in range(100)]  # ties
    want = expected(rows, lambda i: i % 10 == 0)
    assert want and found(spark, rows) == want
    assert found(spark, rows, block=7) == want


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.5], 1, None, None), (1, [1.0, 1.0], 1, None, None), (2, [0.5, 0.1], 2, None, None), (3, None, 1, None, None),
        (4, [1.0, None], 2, None, None), (5, [float("nan"), 1.0], 2, None, None), (6, [0.6, 0.1, 9.0], 2, None, None), (7, [0.5], 2, None, None),
        (8, [float("inf"), 1.0], 2, None, None), (9, [0.5, 0.1], None, None, None), (None, [0.5, 0.1], 2, None, None), (10, [0.0, 0.0], 2, None, None),
        (11, [], 2, None, None), (20, [-0.001, 0.001], 3, None, None), (21, [-1.0, 0.3], 3, None, None),
    ]
    want = expected(rows, lambda i: i % 10 == 0)
    assert want and found(spark, rows) == want
    assert found(spark, []) == [] and found(spark, rows[1:2]) == [] and found(spark, rows[:1]) == []


def test_tree_has_the_shortest_edges():
    order, parent, length = spanning_tree(np.array([[0.0], [10.0], [1.0], [9.0], [1.0]]))
    assert order[0] == 0 and parent[0] == -1
    assert sorted(length[1:].tolist()) == [0.0, 1.0, 1.0, 8.0]
    assert all(list(order).index(parent[k]) < list(order).index(k) for k in range(1, 5))
