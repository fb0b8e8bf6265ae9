"""What the fact table is joined from: odd records, and that nothing is computed or moved twice for it."""

import datetime as dt

import pytest

from ledgerline.operators.activity import records_in_alerts
from ledgerline.operators.audit import send_status_events
from ledgerline.operators.ledger import busy_customers

from .helpers import BASE, events


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def first_plan(df) -> str:
    """The physical plan before adaptive execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_alerted_records_come_from_one_pass(spark):
    later = BASE + dt.timedelta(minutes=5)
    rows = [
        *[{"seq": i} for i in range(1, 5)], {"seq": 4}, *[{"seq": i, "record_ts": later} for i in range(11, 15)],
        *[{"seq": i, "key": "c001"} for i in range(21, 25)], *[{"seq": i, "key": None} for i in range(31, 39)],
    ]
    kept = events(spark, rows)
    found = records_in_alerts(kept)
    assert sorted(r["seq"] for r in found.collect()) == [1, 2, 3, 4, 4]
    assert records_in_alerts(kept.limit(0)).isEmpty()
    assert "Join" not in first_plan(found)


def test_copies_are_dropped_where_acknowledgements_are_joined(spark, no_broadcast):
    rows = [{"seq": 1}, {"seq": 1}, {"seq": 1, "source_partition": 1}, {"seq": 2, "transaction_id": None, "key": None}, {"seq": 3}]
    acks = spark.createDataFrame([(1, True, BASE), (1, True, BASE), (2, False, BASE), (9, True, BASE)], "seq long, delivered boolean, acked_at timestamp")
    sends = send_status_events(events(spark, rows), acks)
    found = sorted((r["source_partition"], r["seq"], r["status"]) for r in sends.collect())
    assert found == [(0, 1, "SENT"), (0, 2, "FAILED"), (1, 1, "SENT")]
    assert first_plan(sends).count("Exchange hashpartitioning") == 2


def test_busy_customers_have_an_id_and_more_records_than_a_block(spark):
    log = events(spark, [{"customer_id": c} for c in ("a", "b", "b", None, None, None)])
    assert busy_customers(log, 1) == ["b"]
    assert busy_customers(log, 2) == busy_customers(log.limit(0), 1) == []
