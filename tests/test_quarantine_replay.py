"""Repair of quarantined records.  All records here are made up, their faults too."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.schemas import TXN_WIRE_SCHEMA

from .helpers import BASE

GOOD = '"transactionId":"T","customerId":"C1","type":"FEE","amount":5,"timestamp":"2026-03-01 10:00:00","status":"PENDING"'


def changed(old: str, new: str) -> str:
    assert old in GOOD
    return "{" + GOOD.replace(old, new) + "}"


CASES = [  # value, outcome, reason
    ("{" + GOOD + "}", None, None),
    (changed('"C1"', "null"), "REPLAYED", None),
    (changed('"customerId":"C1",', ""), "REPLAYED", None),
    (changed('"FEE"', '" fee "'), "REPLAYED", None),
    (changed('"PENDING"', '"Pending "'), "REPLAYED", None),
    (changed("01 10", "01T10"), "REPLAYED", None),
    (changed('"FEE","amount":5,"timestamp":"2026-03-01 10', '"fEe","amount":5,"timestamp":"2026-03-01T10'), "REPLAYED", None),
    (changed('"FEE"', '"\\tFEE"'), "QUARANTINED", "bad_type"),
    (changed('"FEE"', '"fees"'), "QUARANTINED", "bad_type"),
    (changed("01 10:00:00", "01T10:00:00Z"), "QUARANTINED", "bad_timestamp"),
    (changed("01 10", "32T10"), "QUARANTINED", "bad_timestamp"),
    (changed(":5,", ":5.001,"), "QUARANTINED", "bad_amount"),
    (changed('"FEE","amount":5', '"fee"'), "QUARANTINED", "missing_field"),
    ("{}", "QUARANTINED", "missing_field"),
    ("{" + GOOD, "QUARANTINED", "not_json"),
    ("", "QUARANTINED", "not_json"),
]


def test_faults_of_form_are_repaired_and_sent_once(spark):
    data, root = (tempfile.mkdtemp(prefix=f"ledgerline-{n}-") for n in ("wire", "replay"))
    names = [f.name for f in TXN_WIRE_SCHEMA.fields]
    rows = [{"key": "C1", "source_partition": 0, "seq": k, "record_ts": BASE, "value": case[0]} for k, case in enumerate(CASES)]
    table = spark.createDataFrame([tuple(r[n] for n in names) for r in rows + rows[3:5]], TXN_WIRE_SCHEMA)
    table.write.parquet(os.path.join(data, "txn_wire.parquet"))
    for _ in range(2):
        got = jobs.quarantine_replay(spark, data, root)
        assert {r["seq"]: (r["outcome"], r["reason"]) for r in got.collect()} == {k: c[1:] for k, c in enumerate(CASES) if c[1]}
        assert got.count() == len(CASES) - 1
        sent = got.filter("outcome = 'REPLAYED'").select("transaction_id", "customer_id", "type", F.col("amount").cast("int"), "status").distinct()
        assert [tuple(r) for r in sent.collect()] == [("T", "C1", "FEE", 5, "PENDING")]
        assert got.filter("outcome = 'QUARANTINED' and coalesce(transaction_id, customer_id, type, status) is not null").count() == 0
        assert spark.read.parquet(f"{root}/transactions").count() == 6
