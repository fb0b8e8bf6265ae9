"""Jobs whose answer is approximate or random, checked against their stated bounds."""

import math

import pytest

from ledgerline.plans import jobs

from .conftest import data_dir, duck_for

VALID_SQL = """
    SELECT DISTINCT ON (source_partition, seq) * FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','PAYMENT','REFUND','FEE','INTEREST','ADJUSTMENT')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_estimate_within_five_percent(spark, folder):
    con = duck_for(data_dir(folder))
    exact = dict(con.execute(
        f"SELECT CAST(ts AS DATE), count(DISTINCT customer_id) FROM ({VALID_SQL}) GROUP BY 1"
    ).fetchall())
    got = {r["day"]: r["active_customers_est"] for r in jobs.approx_daily_active_customers(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_rank_error(spark, folder):
    con = duck_for(data_dir(folder))
    amounts = {}
    for t, a in con.execute(f"SELECT type, CAST(amount AS DOUBLE) FROM ({VALID_SQL})").fetchall():
        amounts.setdefault(t, []).append(a)
    rows = jobs.amount_quantiles_by_type(spark, data_dir(folder)).collect()
    assert {r["type"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["type"]])
        n = len(values)
        assert r["txn_count"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of type {r['type']}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_keys_bounds(spark, folder):
    con = duck_for(data_dir(folder))
    counts = dict(con.execute(f"SELECT key, count(*) FROM ({VALID_SQL}) WHERE key IS NOT NULL GROUP BY key").fetchall())
    n = sum(counts.values())
    rows = jobs.frequent_customers_topk(spark, data_dir(folder)).collect()
    assert len(rows) <= 20
    got = {r["key"]: r["count_est"] for r in rows}
    for k, c in counts.items():
        if c > n / 20:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= n / 1000
        assert abs(est - counts[k]) <= n / 1000


def test_audit_sample_bounds_and_repeatability(spark):
    folder = data_dir("sf0.1")
    con = duck_for(folder)
    per_status = dict(con.execute("SELECT status, count(*) FROM audit_history GROUP BY 1").fetchall())
    first = jobs.audit_sample(spark, folder)
    rows = first.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    kept = {}
    for r in rows:
        kept[r["status"]] = kept.get(r["status"], 0) + 1
    for status, m in per_status.items():
        mean = 0.01 * m
        spread = 4 * math.sqrt(0.01 * 0.99 * m)
        assert max(0, mean - spread) <= kept.get(status, 0) <= mean + spread
    again = sorted(r["id"] for r in jobs.audit_sample(spark, folder).collect())
    assert again == sorted(ids)
    original = {r[0]: r for r in con.execute("SELECT * FROM audit_history").fetchall()}
    for r in rows:
        assert tuple(r)[1:6] == tuple(original[r["id"]])[1:6]
