"""Connected components and PageRank against brute-force versions."""

import numpy as np
import pytest

from ledgerline.plans import jobs

from .conftest import data_dir, duck_for

EDGES_SQL = """
    SELECT source_account_id, destination_account_id FROM (
        SELECT DISTINCT ON (source_partition, seq) * FROM txn_events
        WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
          AND type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','PAYMENT','REFUND','FEE','INTEREST','ADJUSTMENT')
    ) WHERE source_account_id IS NOT NULL AND destination_account_id IS NOT NULL
"""


def _edges(folder):
    return duck_for(data_dir(folder)).execute(EDGES_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_rings_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(folder):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        root = min(members)
        for m in members:
            expected[m] = (root, len(members))
    got = {r["account_id"]: (r["component_id"], r["component_size"]) for r in jobs.transfer_rings(spark, data_dir(folder)).collect()}
    assert got == expected


def test_transfer_rings_long_chain(spark):
    # A path of 200 accounts: label propagation would need 200 rounds.
    rows = [(f"A{i:04d}", f"A{i + 1:04d}") for i in range(200)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    from ledgerline.operators.graph import connected_components

    got = connected_components(edges).collect()
    assert len(got) == 201
    assert {r["component_id"] for r in got} == {"A0000"}
    assert {r["component_size"] for r in got} == {201}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_rank_matches_power_iteration(spark, folder):
    weights = {}
    for a, b in _edges(folder):
        weights[(a, b)] = weights.get((a, b), 0) + 1
    nodes = sorted({n for e in weights for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _b), w in weights.items():
        out[idx[a]] += w
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w / out[idx[a]]
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {row["account_id"]: row["rank"] for row in jobs.account_flow_rank(spark, data_dir(folder)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-4 * r[idx[node]]
