"""Small hand-built tables in the shape of the landed topics.

All customers, accounts, amounts and rules here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import RULE_CHANGES_SCHEMA, TXN_EVENTS_SCHEMA

BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def events(spark, rows: list[dict]):
    """txn_events rows; unspecified fields are null, seq defaults to the position."""
    names = [f.name for f in TXN_EVENTS_SCHEMA.fields]
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("seq", i + 1)
        r.setdefault("source_partition", 0)
        r.setdefault("customer_id", "C001")
        r.setdefault("key", r["customer_id"])
        r.setdefault("transaction_id", f"T{r['seq']}")
        r.setdefault("status", "PENDING")
        r.setdefault("ts", BASE)
        r.setdefault("record_ts", BASE)
        if "amount" in r and r["amount"] is not None:
            r["amount"] = Decimal(str(r["amount"])).quantize(Decimal("0.01"))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, TXN_EVENTS_SCHEMA)


def rule_changes(spark, rows: list[tuple]):
    """(key, seq, record_ts, rule tuple or None) rows."""
    return spark.createDataFrame(rows, RULE_CHANGES_SCHEMA)


def accounts(spark, rows: list[tuple]):
    """(customer_id, balance) rows at version 0."""
    data = [(c, f"name {c}", Decimal(str(b)).quantize(Decimal("0.01")), 0, BASE) for c, b in rows]
    return spark.createDataFrame(
        data, "customer_id string, name string, balance decimal(15,2), version bigint, last_transaction_time timestamp_ntz"
    )
