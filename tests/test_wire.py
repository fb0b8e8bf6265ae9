"""Decoding raw JSON records against a plain-Python reading of the same rules."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest

from ledgerline.plans import jobs
from ledgerline.schemas import TRANSACTION_STATUSES, TRANSACTION_TYPES

from .conftest import data_dir, duck_for

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
NUMBER_TEXT = re.compile(r"^-?\d+(\.\d+)?$")


def _amount(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and NUMBER_TEXT.match(v):
        d = Decimal(v)
    else:
        return None
    try:
        if d != d.quantize(Decimal("0.01")) or abs(d) >= Decimal(10) ** 13:
            return None
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.01"))


def _created(v):
    if isinstance(v, list) and len(v) in (5, 6) and all(isinstance(x, int) and not isinstance(x, bool) for x in v):
        try:
            return dt.datetime(*v)
        except ValueError:
            return None
    return None


def read_one(value):
    """(reason, decoded fields) for one raw value."""
    try:
        o = json.loads(value, parse_float=Decimal)
    except (TypeError, ValueError):
        return "not_json", None
    if not isinstance(o, dict):
        return "not_json", None
    if any(o.get(f) is None for f in ("customerId", "amount", "type", "timestamp")):
        return "missing_field", None
    if o["type"] not in TRANSACTION_TYPES:
        return "bad_type", None
    ts = o["timestamp"]
    if not isinstance(ts, str) or not TS.match(ts):
        return "bad_timestamp", None
    try:
        when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_timestamp", None
    amount = _amount(o["amount"])
    if amount is None:
        return "bad_amount", None
    if o.get("status") is not None and o["status"] not in TRANSACTION_STATUSES:
        return "bad_status", None
    return None, (
        o.get("transactionId"), o["customerId"], o["type"], amount, when, o.get("status"),
        o.get("highRisk") is True, o.get("needsApproval") is True, o.get("currency"), _created(o.get("createdAt")),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_quarantine_partition_the_feed(spark, folder):
    con = duck_for(data_dir(folder))
    raw = con.execute("SELECT DISTINCT ON (source_partition, seq) source_partition, seq, value FROM txn_wire").fetchall()
    expected_ok, expected_bad = {}, {}
    for sp, seq, value in raw:
        reason, fields = read_one(value)
        if reason is None:
            expected_ok[(sp, seq)] = fields
        else:
            expected_bad[(sp, seq)] = reason
    decoded = jobs.decode_transactions(spark, data_dir(folder)).collect()
    quarantined = jobs.malformed_records(spark, data_dir(folder)).collect()
    got_ok = {
        (r["source_partition"], r["seq"]): (
            r["transaction_id"], r["customer_id"], r["type"], r["amount"], r["ts"], r["status"],
            r["high_risk"], r["needs_approval"], r["currency"], r["created_at"],
        )
        for r in decoded
    }
    got_bad = {(r["source_partition"], r["seq"]): r["reason"] for r in quarantined}
    assert len(got_ok) == len(decoded) and len(got_bad) == len(quarantined)
    assert got_bad == expected_bad
    assert got_ok == expected_ok


def test_edge_records(spark):
    # Made-up wire records for the test.
    values = [
        '{bad', '{}', '', '[1,2]',
        '{"customerId": "C1", "amount": 5, "type": "CHARGEBACK", "timestamp": "2024-01-01 00:00:00"}',
        '{"customerId": "C1", "amount": 5, "type": "FEE", "timestamp": "2024-01-01T00:00:00"}',
        '{"customerId": "C1", "amount": 999999.995, "type": "FEE", "timestamp": "2024-01-01 00:00:00"}',
        '{"customerId": "C1", "amount": 5, "type": "FEE", "timestamp": "2024-01-01 00:00:00", "status": "done"}',
        '{"customerId": "C1", "amount": "12.50", "type": "FEE", "timestamp": "2024-01-01 01:00:00", "x": 1,'
        ' "createdAt": [2024, 1, 1, 1, 0]}',
    ]
    rows = [("k", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "key string, source_partition int, seq long, record_ts timestamp, value string")
    from ledgerline.sources import wire

    reasons = {r["seq"]: r["reason"] for r in wire.quarantine_malformed(raw).collect()}
    assert reasons == {
        0: "not_json", 1: "missing_field", 2: "not_json", 3: "not_json", 4: "bad_type",
        5: "bad_timestamp", 6: "bad_amount", 7: "bad_status",
    }
    (ok,) = wire.decode_records(raw).collect()
    assert ok["seq"] == 8 and ok["amount"] == Decimal("12.50")
    assert ok["high_risk"] is False and ok["needs_approval"] is False
    assert ok["created_at"] == dt.datetime(2024, 1, 1, 1, 0)


def test_only_strict_json_decodes(spark):
    # Made-up wire records for the test.
    fields = {"customerId": '"C1"', "amount": "5", "type": '"FEE"', "timestamp": '"2024-01-01 00:00:00"'}

    def record(**changed):
        return "{" + ", ".join(f'"{k}": {v}' for k, v in (fields | changed).items()) + "}"

    cases = [
        (record() + " tail", "not_json"),
        (record() + record(), "not_json"),
        (record() + ", " + record(), "not_json"),
        (record().replace('"', "'"), "not_json"),
        (record(amount='"1,234.50"'), "bad_amount"),
        (record(amount="5.0000000000000000001"), "bad_amount"),
        (record(amount="1e-20"), "bad_amount"),
        (record(amount="1." + "0" * 27 + "1"), "bad_amount"),
        (record(amount='"1.' + "0" * 60 + '1"'), "bad_amount"),
        (record(timestamp='"2024-01-01 00:00:00\\n"'), "bad_timestamp"),
        (record(amount="1.5e1"), None),
        (record(amount='"7.500"'), None),
        (record(createdAt='"[2024, 1, 1, 1, 0]"'), None),
        (record(amount="5." + "0" * 40), None),
    ]
    rows = [("k", 0, i, dt.datetime(2024, 1, 1), v) for i, (v, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, "key string, source_partition int, seq long, record_ts timestamp, value string")
    from ledgerline.sources import wire

    reasons = {r["seq"]: r["reason"] for r in wire.quarantine_malformed(raw).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(cases) if reason}
    decoded = {r["seq"]: (r["amount"], r["created_at"]) for r in wire.decode_records(raw).collect()}
    assert decoded == {10: (Decimal("15.00"), None), 11: (Decimal("7.50"), None), 12: (Decimal("5.00"), None), 13: (Decimal("5.00"), None)}
