"""Properties of the ledger fold and the risk score on random inputs.

Postings are compared with a plain-Python fold; results must not depend on row
order in the input, the number of shuffle partitions or the Arrow batch size.
All transactions and accounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import valid_records
from ledgerline.operators import ledger, rules

from .helpers import BASE, accounts, events

TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT", "REFUND", "FEE", "INTEREST", "ADJUSTMENT"]

posting = st.tuples(
    st.sampled_from(["C1", "C2", "C3", "C4"]),
    st.sampled_from(TYPES),
    st.integers(min_value=-5_000_00, max_value=2_000_000_00),
)


def python_fold(rows, opening):
    state = {c: (b, 0) for c, b in opening.items()}
    out = {}
    for seq, (cust, typ, cents) in enumerate(rows, start=1):
        if cust not in state:
            out[seq] = ("FAILED", "no account", None, None)
            continue
        bal, ver = state[cust]
        if typ == "DEPOSIT":
            bal, ver, status, reason = bal + cents, ver + 1, "COMPLETED", None
        elif bal < cents:
            status, reason = "FAILED", "insufficient balance"
        else:
            bal, ver, status, reason = bal - cents, ver + 1, "COMPLETED", None
        state[cust] = (bal, ver)
        out[seq] = (status, reason, Decimal(bal) / 100, ver)
    return out, state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(posting, min_size=1, max_size=40),
    opening=st.dictionaries(st.sampled_from(["C1", "C2", "C3"]), st.integers(0, 3_000_000_00), min_size=1),
    partitions=st.sampled_from([1, 3, 8]),
    batch=st.sampled_from([2, 5, 10000]),
    reverse=st.booleans(),
    busy=st.sets(st.sampled_from(["C1", "C2", "C4"])),
    block_rows=st.integers(1, 15),
)
def test_ledger_matches_python_fold(spark, rows, opening, partitions, batch, reverse, busy, block_rows):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        data = [
            {"customer_id": c, "type": t, "amount": Decimal(cents) / 100, "seq": i + 1,
             "record_ts": BASE + dt.timedelta(seconds=i)}
            for i, (c, t, cents) in enumerate(rows)
        ]
        if reverse:
            data = data[::-1]
        accts = accounts(spark, [(c, Decimal(b) / 100) for c, b in opening.items()])
        posted = ledger.post_ledger(valid_records(events(spark, data)), accts, busy=busy, block_rows=block_rows)
        got = {r["seq"]: (r["status"], r["failure_reason"], r["balance_after"], r["version"]) for r in posted.collect()}
        want, final = python_fold(rows, opening)
        assert got == want
        closing = {r["customer_id"]: (r["balance"], r["version"]) for r in ledger.closing_accounts(posted, accts).collect()}
        assert closing == {c: (Decimal(b) / 100, v) for c, (b, v) in final.items()}
        recon = ledger.reconcile(posted, accts).collect()
        assert all(r["balanced"] for r in recon)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_busy_account_is_posted_by_many_tasks(spark):
    n, block_rows = 60_000, 2_000
    rows = spark.range(1, n + 1, 1, 6).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("C"), F.col("id") % 7)).otherwise("busy").alias("customer_id"),
        F.col("id").alias("seq"), F.lit(0).alias("source_partition"),
        # The account runs dry in the middle third and is filled up again.
        F.when((F.col("id") % 3 == 0) & ~F.col("id").between(n // 3, n // 2), "DEPOSIT").otherwise("PAYMENT").alias("type"),
        (F.xxhash64("id") % 9_000 + 10_000).cast("decimal(15,2)").alias("amount"),
    )
    accts = accounts(spark, [("busy", Decimal(90_000_000)), ("C1", Decimal(0)), ("C2", Decimal(100_000))])
    carry = ["customer_id", "seq", "source_partition", "type", "amount", "status"]
    rows = rows.withColumn("status", F.lit(None).cast("string"))
    found = ledger.busy_customers(rows, block_rows)
    assert found == ["busy"]
    whole, blocks = (ledger.post_ledger(rows, accts, carry, busy=b, block_rows=block_rows) for b in ([], found))
    assert blocks.exceptAll(whole).count() == 0 == whole.exceptAll(blocks).count()
    assert {r[0] for r in blocks.filter("customer_id = 'busy'").select("accepted").distinct().collect()} == {True, False}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join such small partitions
    try:
        assert blocks.filter("customer_id = 'busy'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(st.sampled_from(TYPES), st.integers(-50_000_00, 5_000_000_00), st.integers(0, 23), st.booleans()),
    min_size=1, max_size=30,
))
def test_scores_are_capped_and_large_rows_split(spark, rows):
    data = [
        {"type": t, "amount": Decimal(c) / 100, "ts": dt.datetime(2024, 1, 1, h, 0, 0), "high_risk": hr, "seq": i + 1}
        for i, (t, c, h, hr) in enumerate(rows)
    ]
    valid = valid_records(events(spark, data))
    scored = rules.score(rules.attach_rules_asof(flag_large(valid), rules.seed_rule_changes(spark))).collect()
    assert len(scored) == len(rows)
    for r in scored:
        assert r["risk_score"] <= 100.0
        if r["type"] not in ("TRANSFER", "WITHDRAWAL", "PAYMENT", "DEPOSIT") or r["amount"] <= -10000:
            assert r["risk_score"] == 0.0
        if r["amount"] >= Decimal("1000000"):
            assert r["high_risk"] and r["needs_approval"]
