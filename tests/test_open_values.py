"""Jobs with a column whose value is left open: the fixed part is checked exactly."""

import io
import os
import re
from contextlib import redirect_stdout
from collections import Counter

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import reference_queries
from ledgerline.sources import sinks

from .compare import rows_of_duck, rows_of_spark
from .conftest import data_dir, duck_for

SQL = reference_queries()
VALID_SQL = """
    SELECT DISTINCT ON (source_partition, seq) * FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','PAYMENT','REFUND','FEE','INTEREST','ADJUSTMENT')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_lists_every_valid_record_in_order(spark, folder):
    con = duck_for(data_dir(folder))
    expected = {
        c: [tuple(x) for x in lst]
        for c, lst in con.execute(
            f"""SELECT customer_id, list([transaction_id, type, CAST(amount AS VARCHAR), status]
                                        ORDER BY seq, source_partition)
                FROM ({VALID_SQL}) GROUP BY customer_id"""
        ).fetchall()
    }
    rows = jobs.customer_timeline(spark, data_dir(folder)).collect()
    got = {
        r["customer_id"]: [(e["transaction_id"], e["type"], str(e["amount"]), e["status"]) for e in r["transactions"]]
        for r in rows
    }
    assert got == expected
    assert all(r["txn_count"] == len(r["transactions"]) and r["last_updated"] is not None for r in rows)
    summary = jobs.timeline_summary(spark, data_dir(folder)).collect()
    assert {r["customer_id"]: r["txn_count"] for r in summary} == {c: len(v) for c, v in expected.items()}
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|N/A", r["last_updated_text"]) for r in summary)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_snapshot_update(spark, folder):
    con = duck_for(data_dir(folder))
    postings_sql = SQL["account_postings"]
    _, posted = rows_of_duck(con, postings_sql)
    accounts = {r[0]: r for r in con.execute("SELECT * FROM account_snapshots").fetchall()}
    got = {r["customer_id"]: r for r in jobs.account_snapshot_update(spark, data_dir(folder)).collect()}
    assert set(got) == set(accounts)
    cols = [d for d in jobs.account_postings(spark, data_dir(folder)).columns]
    last = {}
    for row in posted:
        rec = dict(zip(cols, row))
        if rec["balance_after"] is None:
            continue
        key = rec["customer_id"]
        if key not in last or (rec["seq"], rec["source_partition"]) > (last[key]["seq"], last[key]["source_partition"]):
            last[key] = rec
    for cid, acct in accounts.items():
        row = got[cid]
        if cid in last and last[cid]["version"] != acct[3]:
            assert row["balance"] == last[cid]["balance_after"]
            assert row["version"] == last[cid]["version"]
            assert row["last_transaction_time"] is not None
        else:
            assert (row["balance"], row["version"], row["last_transaction_time"]) == (acct[2], acct[3], acct[4])
        assert row["name"] == acct[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marked_records(spark, folder):
    postings = {(r["source_partition"], r["seq"]): r for r in jobs.account_postings(spark, data_dir(folder)).collect()}
    done = jobs.mark_processed_records(spark, data_dir(folder)).collect()
    failed = jobs.mark_failed_records(spark, data_dir(folder)).collect()
    assert len(done) + len(failed) == len(postings)
    for r in done:
        p = postings[(r["source_partition"], r["seq"])]
        assert p["status"] == "COMPLETED" and r["status"] == "COMPLETED" and r["last_modified_at"] is not None
    for r in failed:
        p = postings[(r["source_partition"], r["seq"])]
        assert p["status"] == "FAILED" and r["metadata"]["failureReason"] == p["failure_reason"]
        assert r["last_modified_at"] is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_rows_are_the_lifecycle_events(spark, folder):
    sends = jobs.send_status_events(spark, data_dir(folder))
    posts = jobs.account_postings(spark, data_dir(folder))
    required = ["transaction_id", "customer_id", "type", "amount", "status", "ts"]
    expected = Counter()
    for df in (sends, posts):
        for r in df.dropna(subset=required).select(*required).collect():
            expected[tuple(r)] += 1
    rows = jobs.audit_log_rows(spark, data_dir(folder)).collect()
    got = Counter(
        (r["transaction_id"], r["customer_id"], r["transaction_type"], r["amount"], r["status"], r["transaction_time"])
        for r in rows
    )
    assert got == expected
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    again = sorted(r["id"] for r in jobs.audit_log_rows(spark, data_dir(folder)).select("id").collect())
    assert again == sorted(ids)
    assert all(r["error_message"] is None and r["created_at"] is not None for r in rows)


def test_send_events_give_unique_ids(spark):
    rows = jobs.send_status_events(spark, data_dir("odd")).collect()
    generated = [r for r in rows if r["transaction_id"] is None]
    assert not generated


def test_segments_cover_every_active_customer(spark):
    folder = data_dir("sf0.01")
    seg = jobs.customer_segments(spark, folder).collect()
    active = {r[0] for r in duck_for(folder).execute(f"SELECT DISTINCT customer_id FROM ({VALID_SQL})").fetchall()}
    assert {r["customer_id"] for r in seg} == active
    assert {r["segment"] for r in seg} <= set(range(5))
    again = {r["customer_id"]: r["segment"] for r in jobs.customer_segments(spark, folder).collect()}
    assert again == {r["customer_id"]: r["segment"] for r in seg}


def test_refusal_propensity_is_a_probability(spark):
    rows = jobs.refusal_propensity(spark, data_dir("sf0.01")).collect()
    balances = {r["customer_id"]: r["balance"] for r in jobs.account_snapshot_update(spark, data_dir("sf0.01")).collect()}
    assert {r["customer_id"]: r["closing_balance"] for r in rows} == balances
    assert all(0.0 <= r["refusal_probability"] <= 1.0 for r in rows)
    with_refusals = [r["refusal_probability"] for r in rows if r["past_refusals"] > r["past_debits"] / 2]
    without = [r["refusal_probability"] for r in rows if r["past_refusals"] == 0]
    if with_refusals and without:
        assert sum(with_refusals) / len(with_refusals) > sum(without) / len(without)


def test_dataflow_writes_every_output_and_continues(spark, tmp_path):
    scratch = str(tmp_path)
    folder = data_dir("sf0.001")
    got = {r["output"]: r["rows"] for r in jobs.analytics_dataflow(spark, folder, scratch).collect()}
    jobs_of_outputs = {
        "large-transactions": jobs.large_transactions,
        "risk-evaluated-transactions": jobs.risk_evaluation,
        "suspicious-transactions": jobs.velocity_alerts,
        "alert-notices": jobs.alert_notices,
        "transaction-stats": jobs.hourly_stats,
        "transaction-timeline": jobs.customer_timeline,
        "customer-balances": jobs.customer_balance_state,
    }
    for output, job in jobs_of_outputs.items():
        stored, expected = sinks.read_version(spark, f"{scratch}/{output}"), job(spark, folder)
        assert stored.columns == expected.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
        assert got[output] == stored.count()
    assert got["transactions-processed"] == jobs.processed_count(spark, folder).first()[0]
    # Stopped in the middle of a write: the output is written again, the others are kept.
    os.remove(f"{scratch}/alert-notices/version=1/_SUCCESS")
    again = {r["output"]: r["rows"] for r in jobs.analytics_dataflow(spark, folder, scratch).collect()}
    assert again == got
    assert os.path.exists(f"{scratch}/alert-notices/version=2/_SUCCESS")
    assert not os.path.exists(f"{scratch}/transaction-stats/version=2")


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_push_filters_and_broadcast_rules(spark):
    folder = data_dir("sf0.01")
    plan = jobs.logs_by_customer(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,C000000001)]" in plan
    status_plan = formatted_plan(jobs.logs_by_status(spark, folder))
    assert "EqualTo(status,FAILED)" in status_plan
    range_plan = formatted_plan(jobs.logs_between(spark, folder))
    assert "GreaterThanOrEqual(transaction_time,2026-02-10T00:00)" in range_plan
    assert "LessThanOrEqual(transaction_time,2026-02-12T23:59:59)" in range_plan
    scored = jobs.risk_evaluation(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in scored or "BroadcastExchange" in scored
    assert "Python" not in scored and "ArrowEval" not in scored
    scan = jobs.processed_count(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_partition:int,seq:bigint,customer_id:string,type:string" in scan
    assert "description" not in scan and "metadata" not in scan
