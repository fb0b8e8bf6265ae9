"""Per-key state functions for ``applyInPandasWithState``.

Each function sorts its key's rows of the micro-batch by arrival order
(``seq, source_partition``) before applying them; order across micro-batches
is the order of the source.  State is small per key (a balance, a version, at
most ten recent entries), except the full timeline, which holds what the
timeline output publishes.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import types as T

INSUFFICIENT = "insufficient balance"
NO_ACCOUNT = "no account"

BALANCE_STATE = T.StructType([
    T.StructField("balance_cents", T.LongType()),
    T.StructField("recent", T.StringType()),
])
BALANCE_OUT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("balance_cents", T.LongType()),
    T.StructField("recent", T.StringType()),
])
RECENT_FIELDS = ["seq", "transaction_id", "customer_id", "type", "amount", "ts", "status"]


def _ordered(frames) -> pd.DataFrame:
    pdf = pd.concat(list(frames), ignore_index=True)
    return pdf.sort_values(["seq", "source_partition"], kind="stable")


def balance_update(key, frames, state):
    """Net balance of deposits minus withdrawals and the last ten rows of a key."""
    pdf = _ordered(frames)
    if state.exists:
        balance, recent_json = state.get
        recent = json.loads(recent_json)
    else:
        balance, recent = 0, []
    for row in pdf.itertuples(index=False):
        if row.type == "DEPOSIT":
            balance += int(row.amount_cents)
        elif row.type == "WITHDRAWAL":
            balance -= int(row.amount_cents)
        entry = {f: (None if pd.isna(getattr(row, f)) else str(getattr(row, f))) for f in RECENT_FIELDS}
        entry["seq"] = int(row.seq)
        recent.append(entry)
    recent = recent[-10:]
    text = json.dumps(recent)
    state.update((balance, text))
    yield pd.DataFrame({"key": [key[0]], "balance_cents": [balance], "recent": [text]})


TIMELINE_STATE = T.StructType([T.StructField("entries", T.StringType())])
TIMELINE_OUT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("entries", T.StringType()),
])
TIMELINE_FIELDS = ["transaction_id", "customer_id", "amount", "type", "ts", "status"]


def timeline_update(key, frames, state):
    """Append the key's rows to its history and emit the whole history."""
    pdf = _ordered(frames)
    entries = json.loads(state.get[0]) if state.exists else []
    for row in pdf.itertuples(index=False):
        entries.append({f: (None if pd.isna(getattr(row, f)) else str(getattr(row, f))) for f in TIMELINE_FIELDS})
    text = json.dumps(entries)
    state.update((text,))
    yield pd.DataFrame({"customer_id": [key[0]], "txn_count": [len(entries)], "entries": [text]})


LEDGER_STATE = T.StructType([
    T.StructField("has_account", T.BooleanType()),
    T.StructField("balance_cents", T.LongType()),
    T.StructField("version", T.LongType()),
])


def ledger_output_schema(carry: T.StructType) -> T.StructType:
    return T.StructType(list(carry.fields) + [
        T.StructField("accepted", T.BooleanType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("balance_after_cents", T.LongType()),
        T.StructField("version", T.LongType()),
    ])


def make_ledger_update(carry_names: list[str], credit_types: tuple[str, ...] = ("DEPOSIT",)):
    """A state function posting a customer's rows in arrival order.

    On first sight of a customer the state is seeded from the joined opening
    balance (``_open_cents``, ``_open_version``); without an account every
    posting is refused.
    """

    def update(key, frames, state):
        pdf = _ordered(frames)
        if state.exists:
            has_account, balance, version = state.get
        else:
            first = pdf.iloc[0]
            has_account = not pd.isna(first["_open_cents"])
            balance = int(first["_open_cents"]) if has_account else 0
            version = int(first["_open_version"]) if has_account else 0
        accepted, reasons, after, versions = [], [], [], []
        for amount, typ in zip(pdf["_cents"], pdf["type"]):
            amount = int(amount)
            if not has_account:
                accepted.append(False)
                reasons.append(NO_ACCOUNT)
                after.append(None)
                versions.append(None)
                continue
            if typ in credit_types:
                balance += amount
                version += 1
                accepted.append(True)
                reasons.append(None)
            elif balance < amount:
                accepted.append(False)
                reasons.append(INSUFFICIENT)
            else:
                balance -= amount
                version += 1
                accepted.append(True)
                reasons.append(None)
            after.append(balance)
            versions.append(version)
        state.update((has_account, balance, version))
        out = pdf[carry_names].copy()
        out["accepted"] = accepted
        out["failure_reason"] = reasons
        out["balance_after_cents"] = pd.array(after, dtype="Int64")
        out["version"] = pd.array(versions, dtype="Int64")
        yield out

    return update


ENTRY_COUNT_STATE = T.StructType([T.StructField("entries", T.LongType())])


def entry_positions_schema(carry: T.StructType) -> T.StructType:
    return T.StructType(list(carry.fields) + [T.StructField("position", T.LongType())])


def make_entry_positions(carry_names: list[str]):
    """A state function numbering a customer's records 1, 2, ... in arrival
    order; the only state is the number of entries so far."""

    def update(key, frames, state):
        pdf = _ordered(frames)
        start = state.get[0] if state.exists else 0
        out = pdf[carry_names].copy()
        out["position"] = range(start + 1, start + 1 + len(out))
        state.update((start + len(out),))
        yield out

    return update
