"""What the analytics dataflow stages between its read and its outputs."""

from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import RECORD_COLUMNS, valid_records
from ledgerline.operators import rules
from ledgerline.plans.dataflow import staged_records, write_outputs
from ledgerline.sources.sinks import read_version

from .helpers import BASE, events, rule_changes


def test_copies_are_dropped_in_the_shuffle_that_groups_customers(spark, capsys):
    rows = [{"customer_id": f"C{i % 5}", "seq": i, "type": "DEPOSIT", "amount": i} for i in range(1, 40)]
    staged = staged_records(events(spark, [*rows, *rows[:7], {"seq": 99, "type": "DEPOSIT"}]))
    staged.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "rangepartitioning(customer_id" in plan
    assert sorted(r["seq"] for r in staged.collect()) == list(range(1, 40))


def test_windows_stage_only_what_they_read(spark, tmp_path):
    evts = events(spark, [{"type": "DEPOSIT", "amount": 5}] * 6)
    outputs = write_outputs(evts, rule_changes(spark, []), str(tmp_path))
    assert [r["txn_count"] for r in outputs["suspicious-transactions"].collect()] == [6]
    counted = read_version(spark, f"{tmp_path}/counted-records")
    assert {"transaction_id", "customer_id", "status"}.isdisjoint(counted.columns)
    assert list(tmp_path.glob("counted-records/*/*.zstd.parquet"))


def test_valid_records_are_stored_once_with_their_scores(spark, tmp_path):
    rows = [
        {"seq": 1, "type": "DEPOSIT", "amount": 5}, {"seq": 1, "type": "DEPOSIT", "amount": 5},
        {"seq": 2, "type": "PAYMENT", "amount": 2_000_000, "key": None}, {"seq": 3, "type": "PAYMENT", "amount": 7, "high_risk": True},
        {"seq": 4, "type": "payment", "amount": 7}, {"seq": 5, "type": "PAYMENT"}, {"seq": 6, "type": "REFUND", "amount": -20_000, "transaction_id": None},
    ]
    evts, changes = events(spark, rows), rule_changes(spark, [("PAYMENT", 1, BASE, ("PAYMENT", 10.0, None, 1.0))])
    outputs = write_outputs(evts, changes, str(tmp_path))
    whole = [p.name for p in tmp_path.iterdir() if {"transaction_id", "status"} <= set(read_version(spark, str(p)).columns)]
    assert sorted(whole) == ["large-transactions", "risk-evaluated-transactions"]

    valid = valid_records(evts, [*RECORD_COLUMNS, "high_risk", "needs_approval"])
    scored = rules.score(rules.attach_rules_asof(flag_large(valid), changes)).drop("has_rule", *rules.RULE_FIELDS)
    found = outputs["risk-evaluated-transactions"]
    assert found.columns == scored.columns and sorted(r["seq"] for r in found.collect()) == [1, 2, 3, 6]
    assert found.exceptAll(scored).isEmpty() and scored.exceptAll(found).isEmpty()
    assert [r["seq"] for r in outputs["large-transactions"].collect()] == [2]
