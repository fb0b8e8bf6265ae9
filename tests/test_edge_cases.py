"""Hand-built edge cases of scoring, the two balances, windows and record stamps."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.records import mark_failed
from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import counted_records, valid_records
from ledgerline.operators import activity, audit, ledger, rules

from .helpers import BASE, accounts, events, rule_changes

EPOCH = dt.datetime(1970, 1, 1)


def _t(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s)


RISK_CASES = [
    ("DEPOSIT", 0, "12:00:00", False, 5.0),
    ("DEPOSIT", 90000, "12:00:00", False, 15.0),
    ("PAYMENT", 90000, "12:00:00", False, 24.2),
    ("WITHDRAWAL", 90000, "12:00:00", False, 33.6),
    ("TRANSFER", 90000, "06:00:00", False, 45.5),
    ("TRANSFER", 90000, "22:59:59", False, 45.5),
    ("TRANSFER", 90000, "23:00:00", False, 54.6),
    ("TRANSFER", 90000, "05:59:59", False, 54.6),
    ("TRANSFER", 90000, "12:00:00", True, 68.3),
    ("DEPOSIT", 999999.99, "12:00:00", False, 25.0),
    ("DEPOSIT", 1000000, "12:00:00", False, 37.6),
    ("TRANSFER", 1000000, "12:00:00", False, 97.6),
    ("TRANSFER", 1000000, "23:00:00", False, 100.0),
    ("FEE", 2000000, "23:00:00", False, 0.0),
    ("DEPOSIT", -9000, "12:00:00", False, -5.0),
    ("DEPOSIT", -20000, "12:00:00", False, 0.0),
]


def test_risk_scores_with_seed_rules(spark):
    rows = [
        {"type": t, "amount": a, "ts": _t(h), "high_risk": hr, "record_ts": BASE}
        for t, a, h, hr, _ in RISK_CASES
    ]
    txns = flag_large(valid_records(events(spark, rows)))
    seeds = rules.seed_rule_changes(spark)
    got = {r["seq"]: r["risk_score"] for r in rules.score(rules.attach_rules_asof(txns, seeds)).collect()}
    assert got == {i + 1: case[-1] for i, case in enumerate(RISK_CASES)}


def test_rule_defaults_and_deletion(spark):
    # A FEE rule with all fields null, then a deletion of FEE.
    changes = rule_changes(spark, [
        ("FEE", 1, dt.datetime(2024, 1, 1, 0, 0), (None, None, None, None)),
        ("FEE", 2, dt.datetime(2024, 1, 1, 11, 0), None),
    ])
    rows = [
        {"type": "FEE", "amount": 90000, "ts": _t("12:00:00"), "record_ts": dt.datetime(2024, 1, 1, 10, 0)},
        {"type": "FEE", "amount": 90000, "ts": _t("12:00:00"), "record_ts": dt.datetime(2024, 1, 1, 12, 0)},
    ]
    txns = flag_large(valid_records(events(spark, rows)))
    got = {r["seq"]: r["risk_score"] for r in rules.score(rules.attach_rules_asof(txns, changes)).collect()}
    assert got == {1: 20.0, 2: 0.0}
    assert rules.latest_rules(changes).count() == 0


def test_rule_in_force_is_greatest_offset_not_latest_time(spark):
    # The change with the larger offset has the earlier record time; it wins once both are visible.
    changes = rule_changes(spark, [
        ("DEPOSIT", 10, dt.datetime(2024, 1, 1, 9, 0), ("DEPOSIT", 50.0, 1.0, 1.0)),
        ("DEPOSIT", 5, dt.datetime(2024, 1, 1, 9, 30), ("DEPOSIT", 7.0, 1.0, 1.0)),
    ])
    rows = [
        {"type": "DEPOSIT", "amount": 0, "ts": _t("12:00:00"), "record_ts": dt.datetime(2024, 1, 1, 9, 15)},
        {"type": "DEPOSIT", "amount": 0, "ts": _t("12:00:00"), "record_ts": dt.datetime(2024, 1, 1, 10, 0)},
        {"type": "DEPOSIT", "amount": 0, "ts": _t("12:00:00"), "record_ts": dt.datetime(2024, 1, 1, 8, 0)},
    ]
    txns = flag_large(valid_records(events(spark, rows)))
    got = {r["seq"]: r["risk_score"] for r in rules.score(rules.attach_rules_asof(txns, changes)).collect()}
    assert got == {1: 50.0, 2: 50.0, 3: 0.0}


LEDGER_ROWS = [
    ("C004", "WITHDRAWAL", 200000), ("C004", "PAYMENT", 60000), ("C004", "FEE", 50000),
    ("C004", "DEPOSIT", 1000000), ("C004", "REFUND", 100), ("C004", "TRANSFER", 900), ("C999", "DEPOSIT", 10),
]


def _ledger_events(spark):
    rows = [
        {"customer_id": c, "type": t, "amount": a, "record_ts": BASE + dt.timedelta(seconds=i)}
        for i, (c, t, a) in enumerate(LEDGER_ROWS)
    ]
    return events(spark, rows)


def test_two_balances(spark):
    evts = _ledger_events(spark)
    postings = ledger.post_ledger(valid_records(evts), accounts(spark, [("C004", 250000)]))
    got = {r["seq"]: (r["status"], r["failure_reason"], r["balance_after"], r["version"]) for r in postings.collect()}
    d = Decimal
    assert got == {
        1: ("COMPLETED", None, d("50000.00"), 1),
        2: ("FAILED", "insufficient balance", d("50000.00"), 1),
        3: ("COMPLETED", None, d("0.00"), 2),
        4: ("COMPLETED", None, d("1000000.00"), 3),
        5: ("COMPLETED", None, d("999900.00"), 4),
        6: ("COMPLETED", None, d("999000.00"), 5),
        7: ("FAILED", "no account", None, None),
    }
    net = {r["key"]: r["balance"] for r in activity.net_balance(counted_records(evts)).collect()}
    assert net == {"C004": Decimal("-200000.00"), "C999": Decimal("10.00")}
    kept = activity.with_lateness(counted_records(evts)).filter(~F.col("late_5min"))
    assert activity.velocity_alerts(activity.velocity_counts(kept)).count() == 1
    (alert,) = activity.velocity_alert_updates(kept).collect()
    assert alert["seq"] == 6
    (stats,) = activity.hourly_stats(kept.filter(F.col("key") == "C004")).collect()
    assert (stats["total_amount"], stats["txn_count"], stats["max_amount"], stats["min_amount"]) == (
        Decimal("311000.00"), 5, Decimal("200000.00"), Decimal("100.00"))
    timeline = {r["customer_id"]: r for r in activity.customer_timeline(valid_records(evts)).collect()}
    assert timeline["C004"]["txn_count"] == 6
    recent = {r["key"]: r["recent"] for r in activity.recent_transactions(counted_records(evts)).collect()}
    assert [e["seq"] for e in recent["C004"]] == [1, 2, 3, 5, 6]


def test_deposit_twice_is_credited_twice(spark):
    rows = [
        {"customer_id": "C001", "type": "DEPOSIT", "amount": 10, "transaction_id": "T1", "seq": 1},
        {"customer_id": "C001", "type": "DEPOSIT", "amount": 10, "transaction_id": "T1", "seq": 2},
    ]
    postings = ledger.post_ledger(valid_records(events(spark, rows)), accounts(spark, [("C001", 0)]))
    closing = ledger.closing_accounts(postings, accounts(spark, [("C001", 0)])).collect()
    assert closing[0]["balance"] == Decimal("20.00") and closing[0]["version"] == 2


def test_ledger_streams_across_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [{"customer_id": "C001", "type": "WITHDRAWAL", "amount": 1, "seq": i + 1} for i in range(20)]
        postings = ledger.post_ledger(valid_records(events(spark, rows)), accounts(spark, [("C001", 7)]))
        got = sorted((r["seq"], r["status"]) for r in postings.collect())
        assert [s for _, s in got] == ["COMPLETED"] * 7 + ["FAILED"] * 13
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _window_rows(times, key="C001", sp=0):
    return [
        {"customer_id": key, "type": "DEPOSIT", "amount": 1, "record_ts": t, "seq": i + 1, "source_partition": sp}
        for i, t in enumerate(times)
    ]


def _at(h, m, s=0, ms=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, ms * 1000)


@pytest.mark.parametrize("times,expected", [
    ([_at(10, 0), _at(10, 1), _at(10, 2), _at(10, 3), _at(10, 4, 59, 999)], [5]),
    ([_at(10, 1), _at(10, 2), _at(10, 3), _at(10, 4), _at(10, 5)], [1, 4]),
    ([_at(10, 0), _at(10, 1), _at(10, 2), _at(10, 3), _at(10, 5), _at(10, 4), _at(10, 4, 30)], [1, 4]),
])
def test_velocity_windows_and_late_rows(spark, times, expected):
    evts = events(spark, _window_rows(times))
    counts = sorted(r["txn_count"] for r in activity.velocity_window_counts(evts, block_rows=2).collect())
    assert counts == expected


def test_hourly_grace(spark):
    keep = events(spark, _window_rows([_at(9, 59, 59, day=2), _at(10, 30)]))
    drop = events(spark, _window_rows([_at(10, 0, 0, day=2), _at(10, 30)]))
    assert activity.hourly_window_stats(keep, block_rows=1).count() == 2
    assert activity.hourly_window_stats(drop, block_rows=1).count() == 1
    late = activity.late_records(drop, block_rows=1).collect()
    assert [(r["seq"], r["late_5min"], r["late_hourly"]) for r in late] == [(2, True, True)]


def test_hourly_max_starts_at_zero(spark):
    rows = [{"type": "DEPOSIT", "amount": a, "seq": i + 1} for i, a in enumerate([-5, -2])]
    (s,) = activity.hourly_stats(counted_records(events(spark, rows))).collect()
    assert (s["total_amount"], s["max_amount"], s["min_amount"]) == (Decimal("-7.00"), Decimal("0.00"), Decimal("-5.00"))


def test_stream_time_blocks_agree_with_one_block(spark):
    times = [_at(10, m % 50, (m * 7) % 60) for m in range(60)]
    evts = events(spark, _window_rows(times, sp=3))
    small = sorted(tuple(r) for r in activity.late_records(evts, block_rows=4).collect())
    whole = sorted(tuple(r) for r in activity.late_records(evts, block_rows=10_000).collect())
    assert small == whole and small


def test_recent_keeps_last_ten_oldest_first(spark):
    rows = [{"type": "PAYMENT", "amount": 1, "ts": _t(f"{23 - i:02d}:00:00"), "seq": i + 1} for i in range(12)]
    evts = events(spark, rows + [{"type": "PAYMENT", "amount": 2000000, "seq": 13}])
    (recent,) = activity.recent_transactions(counted_records(evts)).collect()
    assert [e["seq"] for e in recent["recent"]] == list(range(3, 13))
    (tl,) = activity.customer_timeline(valid_records(evts)).collect()
    assert [e["transaction_id"] for e in tl["transactions"]] == [f"T{i}" for i in range(1, 14)]
    assert {e["status"] for e in tl["transactions"]} == {"PENDING"}


def test_mark_failed_sets_one_reason(spark):
    rows = [
        {"type": "FEE", "amount": 1, "seq": 1, "metadata": None},
        {"type": "FEE", "amount": 1, "seq": 2, "metadata": {"failureReason": "old", "channel": "web"}},
    ]
    out = {r["seq"]: r for r in mark_failed(events(spark, rows), F.lit("no account")).collect()}
    assert out[1]["metadata"] == {"failureReason": "no account"}
    assert out[2]["metadata"] == {"failureReason": "no account", "channel": "web"}
    assert out[1]["status"] == "FAILED" and out[1]["last_modified_at"] is not None


def test_logs_between_is_inclusive(spark):
    data = [(i, "T", "C", "FEE", Decimal("1.00"), "SENT", None, t, t) for i, t in enumerate(
        [dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 12, 23, 59, 59), dt.datetime(2026, 2, 13)])]
    audit_rows = spark.createDataFrame(
        data, "id long, transaction_id string, customer_id string, transaction_type string, amount decimal(15,2),"
        " status string, error_message string, transaction_time timestamp_ntz, created_at timestamp_ntz")
    got = audit.logs_between(audit_rows, "2026-02-10 00:00:00", "2026-02-12 23:59:59").collect()
    assert sorted(r["id"] for r in got) == [0, 1]


def test_timeline_summary_na(spark):
    tl = spark.createDataFrame(
        [("C1", None, [])],
        "customer_id string, last_updated timestamp_ntz, transactions array<struct<transaction_id:string>>",
    )
    (row,) = activity.timeline_summary(tl).collect()
    assert row["last_updated_text"] == "N/A" and row["txn_count"] == 0
