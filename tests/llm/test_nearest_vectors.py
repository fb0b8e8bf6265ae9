import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, list int, score string"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + k, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for k, v in enumerate(vectors)], SCHEMA)


def brute_force(vectors, queries, k):
    vectors = vectors.astype(np.float32).astype(np.float64)
    out = {}
    for q in queries:
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -score.round(12))) if i != q]
        out[q] = order[:k]
    return out


def test_finds_nine_of_ten_neighbours_and_scores_them_exactly(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = np.concatenate([centres[rng.integers(0, 60, 4000)] + 0.4 * rng.normal(size=(4000, 24)), np.repeat(centres[:1], 300, axis=0)])
    rows = nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, k=20, sample_rows=2000, list_rows=100, shard_rows=150).collect()
    expected = brute_force(vectors, range(0, len(vectors), 20), 20)
    found = {}
    exact = vectors.astype(np.float32).astype(np.float64)
    for r in rows:
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
        assert abs(r["score"] - exact[r["query_id"]] @ exact[r["vec_id"]]) < 1e-9
    assert found.keys() == expected.keys()
    for own in found.values():
        own.sort()
        assert [o[0] for o in own] == list(range(1, 21))
        assert [(-s, v) for _, v, s in own] == sorted((-s, v) for _, v, s in own)
    hits = sum(len({v for _, v, _ in found[q]} & set(own)) for q, own in expected.items())
    assert hits >= 0.95 * 20 * len(expected)


def test_recall_holds_where_a_query_needs_hundreds_of_lists(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(9000, 32))  # no clusters at all, the hardest case
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = nearest(table(spark, vectors), F.col("vec_id") % 30 == 0, k=20, sample_rows=9000, list_rows=5).collect()
    expected = brute_force(vectors, range(0, len(vectors), 30), 20)
    found = {q: {r["vec_id"] for r in rows if r["query_id"] == q} for q in expected}
    assert all(len(own) == 20 for own in found.values())
    assert sum(len(found[q] & set(own)) for q, own in expected.items()) >= 0.92 * 20 * len(expected)


def test_odd_vectors_take_no_part_and_few_rows_are_all_returned(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], None, [0, 0], [nan, 1], [1, None], [inf, 0], [2, 0], [2, 0], [-1, 0], [1, 2, 3], []]
    rows = nearest(table(spark, vectors), F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, 6, 2.0), (0, 2, 7, 2.0), (0, 3, 8, -1.0),
        (6, 1, 7, 4.0), (6, 2, 0, 2.0), (6, 3, 8, -2.0),
        (8, 1, 0, -1.0), (8, 2, 6, -2.0), (8, 3, 7, -2.0),
    ]
    assert nearest(table(spark, []), F.col("vec_id") > 0).count() == 0
    assert nearest(table(spark, [None, [0.0]]), F.col("vec_id") >= 0).count() == 0
