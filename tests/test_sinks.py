"""Writers: versioned tables keep old versions, account opening is idempotent,
audit rows land by date, and keyed JSON round-trips."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators import ledger
from ledgerline.plans import jobs
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table

from .conftest import data_dir

DATA = data_dir("sf0.001")


def test_account_versions_and_reopening(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="accounts-"), "accounts")
    base = read_table(spark, DATA, "account_snapshots")
    assert sinks.write_version(base, root) == 1
    customers = read_table(spark, DATA, "customer_profiles")
    new = ledger.open_accounts(customers, sinks.read_version(spark, root))
    n_new = new.count()
    assert n_new == jobs.open_accounts(spark, DATA).count() > 0
    assert sinks.append_accounts(new, root) == 2
    assert ledger.open_accounts(customers, sinks.read_version(spark, root)).count() == 0
    assert sinks.read_version(spark, root, 1).count() == base.count()
    assert sinks.read_version(spark, root).count() == base.count() + n_new
    closing = jobs.account_snapshot_update(spark, DATA)
    assert sinks.write_version(closing, root) == 3
    assert sinks.read_version(spark, root, 2).count() == base.count() + n_new


def test_audit_append_and_keyed_json(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    rows = jobs.audit_log_rows(spark, DATA)
    sinks.append_audit_log(rows, os.path.join(folder, "audit"))
    stored = spark.read.parquet(os.path.join(folder, "audit"))
    assert stored.count() == rows.count()
    assert stored.filter(F.col("date") != F.to_date("transaction_time")).count() == 0
    large = jobs.large_transactions(spark, DATA)
    sinks.publish_records(large, os.path.join(folder, "large"))
    back = spark.read.parquet(os.path.join(folder, "large")).select(
        "key", F.from_json("value", large.schema, sinks.JSON_OPTIONS).alias("v")
    )
    assert back.filter(F.col("key") != F.col("v.customer_id")).count() == 0
    assert back.select("v.*").exceptAll(large).count() == 0
