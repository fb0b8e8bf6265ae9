"""Jobs that join or extend others: each is checked against the jobs it is built on, or a plain-Python version."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline.functions.records import stamp_new
from ledgerline.plans import jobs
from ledgerline.sources.tables import read_table

from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
MILLION = 1_000_000


def by_record(df):
    rows = df.collect()
    found = {(r["source_partition"], r["seq"]): r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_facts_agree_with_their_sources(spark, folder):
    path = data_dir(folder)
    facts = by_record(jobs.transaction_facts(spark, path))
    postings, scores = by_record(jobs.account_postings(spark, path)), by_record(jobs.risk_evaluation(spark, path))
    sends = by_record(jobs.send_status_events(spark, path))
    assert facts.keys() == postings.keys()
    for record, r in facts.items():
        assert (r["posting_status"], r["failure_reason"], r["balance_after"]) == tuple(
            postings[record][c] for c in ("status", "failure_reason", "balance_after"))
        assert (r["risk_score"], r["high_risk"]) == (scores[record]["risk_score"], scores[record]["high_risk"])
        assert r["send_status"] == (sends[record]["status"] if record in sends else None)
    alerted = sum(r["txn_count"] for r in jobs.velocity_alerts(spark, path).collect())
    assert sum(r["in_alert"] for r in facts.values()) == alerted


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_raw_record_has_one_outcome(spark, folder):
    path = data_dir(folder)
    outcomes = by_record(jobs.raw_feed_to_accounts(spark, path))
    assert outcomes.keys() == {(r["source_partition"], r["seq"]) for r in read_table(spark, path, "txn_wire").collect()}
    refused = by_record(jobs.malformed_records(spark, path))
    assert {k: r["reason"] for k, r in outcomes.items() if r["outcome"] == "QUARANTINED"} == {k: r["reason"] for k, r in refused.items()}
    assert all(r["risk_score"] is not None for k, r in outcomes.items() if k not in refused)


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeline_parts_join_to_the_timeline(spark, folder):
    path, parts = data_dir(folder), defaultdict(list)
    for r in sorted(jobs.customer_timeline_capped(spark, path, 7).collect(), key=lambda r: r["part"]):
        assert r["first_position"] == len(parts[r["customer_id"]]) + 1 == 7 * (r["part"] - 1) + 1
        assert r["entry_count"] == len(r["transactions"]) <= 7
        parts[r["customer_id"]] += r["transactions"]
    assert parts == {r["customer_id"]: r["transactions"] for r in jobs.customer_timeline(spark, path).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_stamps_fill_only_what_is_missing(spark, folder):
    path = data_dir(folder)
    stamped = jobs.stamp_new_transactions(spark, path)
    rows = by_record(stamped)
    ids = {r["transaction_id"] for r in read_table(spark, path, "txn_events").collect()}
    for r in read_table(spark, path, "txn_events").collect():
        own = rows[r["source_partition"], r["seq"]]
        assert own["key"] == r["customer_id"] and own["status"] == (r["status"] if r["status"] is not None else "PENDING")
        assert own["transaction_id"] == r["transaction_id"] if r["transaction_id"] is not None else own["transaction_id"] not in ids
        assert own["ts"] == r["ts"] if r["ts"] is not None else own["ts"].microsecond == 0
    fixed = stamped.filter("ts IS NOT NULL").drop("ts")
    assert stamp_new(stamped).drop("ts").select(fixed.columns).exceptAll(fixed).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_rules_follow_the_changelog(spark, folder):
    path = data_dir(folder)
    changes = [r for r in read_table(spark, path, "rule_changes").collect() if r["record_ts"] is not None]
    rows = jobs.rule_in_force_hourly(spark, path).collect()
    assert len({(r["hour_start"], r["type"]) for r in rows}) == len(rows) > 0
    for r in rows:
        own = [c for c in changes if c["key"] == r["type"] and c["record_ts"] <= r["hour_start"]]
        last = max(own, key=lambda c: c["seq"], default=None)
        if last is None or last["rule"] is None:
            assert (r["rule_seq"], r["base_risk"]) == (None, None)
        else:
            base = last["rule"]["base_risk"]
            assert (r["rule_seq"], r["base_risk"]) == (last["seq"], 10.0 if base is None else base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_money_trail_against_one_pass_in_time_order(spark, folder):
    path = data_dir(folder)
    transfers = {(r["source_partition"], r["seq"]): r for r in jobs._valid(spark, path, *jobs.ACCOUNT_PAIR).collect()
                 if r["amount"] > 0 and r["source_account_id"] is not None and r["destination_account_id"] is not None}
    reached = {}
    for r in sorted(transfers.values(), key=lambda r: (r["record_ts"], r["seq"], r["source_partition"])):
        source = reached.get(r["source_account_id"])
        if r["amount"] >= MILLION or (source and source[0] < r["record_ts"]):
            arrival = (r["record_ts"], r["source_partition"], r["seq"], r["source_account_id"])
            reached.setdefault(r["destination_account_id"], arrival)
    assert {r[0]: tuple(r[1:]) for r in jobs.large_money_trail(spark, path).collect()} == reached


@pytest.mark.parametrize("folder", FOLDERS)
def test_topics_hold_every_output_as_keyed_json(spark, folder):
    path = data_dir(folder)
    records = jobs.analytics_topic_records(spark, path).collect()
    sizes = {
        "large-transactions": jobs.large_transactions, "suspicious-transactions": jobs.velocity_alerts,
        "transaction-stats": jobs.hourly_stats, "risk-evaluated-transactions": jobs.risk_evaluation,
        "transaction-timeline": jobs.customer_timeline,
    }
    assert Counter(r["topic"] for r in records) == {t: n for t, job in sizes.items() if (n := job(spark, path).count())}
    values = {(r["topic"], r["key"], r["window_start"], r["source_partition"], r["seq"]): json.loads(r["value"], parse_float=Decimal) for r in records}
    for r in jobs.risk_evaluation(spark, path).collect():
        value = values["risk-evaluated-transactions", r["key"], None, r["source_partition"], r["seq"]]
        assert value["amount"] == r["amount"] and value["timestamp"] == f"{r['ts']:%Y-%m-%d %H:%M:%S}"
        assert float(value["riskScore"]) == r["risk_score"] and value["transactionId"] == r["transaction_id"]
    for r in jobs.hourly_stats(spark, path).collect():
        value = values["transaction-stats", r["key"], r["window_start"], None, None]
        assert (value["count"], value["totalAmount"]) == (r["txn_count"], r["total_amount"])
    for r in jobs.customer_timeline(spark, path).collect():
        value = values["transaction-timeline", r["customer_id"], None, None, None]
        assert [t["transactionId"] for t in value["transactions"]] == [t["transaction_id"] for t in r["transactions"]]
