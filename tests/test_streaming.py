"""Streams equal batch: the landed topics are replayed file by file, with a
restart in the middle, and the streaming outputs are compared with the batch jobs."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import activity
from ledgerline.plans import jobs as batch_jobs
from ledgerline.schemas import SEND_ACKS_SCHEMA
from ledgerline.sources.sinks import JSON_OPTIONS
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs, windows
from ledgerline.streaming.dataflow import start_dataflow
from ledgerline.streaming.io import latest_by, read_output

from .conftest import data_dir
from .helpers import BASE, events

AVAILABLE_NOW = {"availableNow": True}
DATA = data_dir("sf0.001")


def land(spark, table: str, root: str, parts: int, order: str = "seq") -> str:
    """Land a table as ``parts`` files, one offset range after the other, as they would arrive."""
    folder = os.path.join(root, table)
    df = read_table(spark, DATA, table)
    bounds = []
    if parts > 1:
        bounds = df.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)], 100000)).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col(order) > lo)
        if hi is not None:
            part = part.filter(F.col(order) <= hi)
        part.coalesce(1).sortWithinPartitions(order).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


@pytest.fixture(scope="module")
def landed(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-landed-")
    return {
        "root": root,
        "events": land(spark, "txn_events", root, 4),
        "rules": land(spark, "rule_changes", root, 1),
        "wire": land(spark, "txn_wire", root, 3),
        "acks": land(spark, "send_acks", root, 2),
    }


def run_twice(start, checkpoint, **kw):
    """Run with one file per batch up to a stop, then restart and finish."""
    q = start(checkpoint=checkpoint, trigger=AVAILABLE_NOW, max_files_per_trigger=2, **kw)
    q.awaitTermination()
    q = start(checkpoint=checkpoint, trigger=AVAILABLE_NOW, max_files_per_trigger=1, **kw)
    q.awaitTermination()


def values(spark, out_dir, schema):
    return read_output(spark, out_dir).select(F.from_json("value", schema, JSON_OPTIONS).alias("v")).select("v.*")


def test_large_transactions_stream(spark, landed):
    out = os.path.join(landed["root"], "large")
    run_twice(lambda **kw: jobs.start_large_transactions(spark, landed["events"], out, out + "-bad", **kw),
              os.path.join(landed["root"], "ck-large"))
    got = values(spark, out, "source_partition int, seq bigint, high_risk boolean")
    want = batch_jobs.large_transactions(spark, DATA).select("source_partition", "seq", "high_risk")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_risk_stream_equals_batch(spark, landed):
    out = os.path.join(landed["root"], "risk")
    run_twice(lambda **kw: jobs.start_risk_evaluation(spark, landed["events"], landed["rules"], out, **kw),
              os.path.join(landed["root"], "ck-risk"))
    got = values(spark, out, "source_partition int, seq bigint, risk_score double")
    want = batch_jobs.risk_evaluation(spark, DATA).select("source_partition", "seq", "risk_score")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_postings_stream_equals_batch(spark, landed):
    out = os.path.join(landed["root"], "logs")
    changes = os.path.join(landed["root"], "account-changes")
    accounts = read_table(spark, DATA, "account_snapshots")
    run_twice(lambda **kw: jobs.start_account_postings(spark, landed["events"], accounts, out, changes, **kw),
              os.path.join(landed["root"], "ck-ledger"))
    cols = ["source_partition", "seq", "status", "failure_reason", "balance_after", "version"]
    got = read_output(spark, out).select(*cols)
    want = batch_jobs.account_postings(spark, DATA).select(*cols)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    closing = jobs.accounts_as_of(spark, accounts, changes).select("customer_id", "balance", "version")
    want_closing = batch_jobs.account_snapshot_update(spark, DATA).select("customer_id", "balance", "version")
    assert sorted(map(tuple, closing.collect())) == sorted(map(tuple, want_closing.collect()))


def test_balance_and_timeline_state(spark, landed):
    out = os.path.join(landed["root"], "balances")
    run_twice(lambda **kw: jobs.start_balance_state(spark, landed["events"], out, **kw),
              os.path.join(landed["root"], "ck-balance"))
    got = latest_by(read_output(spark, out), ["key"]).select("key", "balance", F.col("recent.seq").alias("seqs"))
    want = batch_jobs.customer_balance_state(spark, DATA).select("key", "balance", F.col("recent.seq").alias("seqs"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    tl = os.path.join(landed["root"], "timeline")
    run_twice(lambda **kw: jobs.start_customer_timeline(spark, landed["events"], tl, **kw),
              os.path.join(landed["root"], "ck-timeline"))
    tl_rows = values(spark, tl, "customer_id string, txn_count bigint")
    last = tl_rows.groupBy("customer_id").agg(F.max("txn_count").alias("n"))
    want_tl = batch_jobs.customer_timeline(spark, DATA).select("customer_id", "txn_count")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, want_tl.collect()))


ALERT = "txn_count bigint, message string, severity string"
STATS = "total_amount decimal(25,2), txn_count bigint, max_amount decimal(15,2), min_amount decimal(15,2)"


def last_of_each_window(spark, out_dir, schema):
    rows = latest_by(read_output(spark, out_dir), ["key", "window_start"])
    return rows.select("key", "window_start", "window_end", F.from_json("value", schema).alias("v")).select("key", "window_start", "window_end", "v.*")


def same_rows(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_windowed_streams_equal_batch(spark, landed):
    root = landed["root"]
    hourly, alerts, notices = (os.path.join(root, n) for n in ("hourly", "alerts", "alert-notices"))
    run_twice(lambda **kw: jobs.start_hourly_stats(spark, landed["events"], hourly, **kw), os.path.join(root, "ck-hourly"))
    same_rows(last_of_each_window(spark, hourly, STATS), batch_jobs.hourly_stats(spark, DATA))
    run_twice(lambda **kw: jobs.start_velocity_alerts(spark, landed["events"], alerts, **kw), os.path.join(root, "ck-alerts"))
    same_rows(last_of_each_window(spark, alerts, ALERT), batch_jobs.velocity_alerts(spark, DATA))
    for _ in range(2):
        jobs.start_alert_notices(spark, alerts, notices, os.path.join(root, "ck-alert-notices"), AVAILABLE_NOW).awaitTermination()
    same_rows(spark.read.parquet(notices), batch_jobs.alert_notices(spark, DATA))


def test_an_open_window_counts_over_files_and_old_records_stay(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-windows-")
    folder, out, large = (os.path.join(root, n) for n in ("events", "alerts", "large"))
    minutes = [[0, 1], [2, 3], [4, -43200]]  # the last one is 30 days old
    seq = 0
    for part in minutes:
        rows = []
        for m in part:
            seq += 1
            rows.append({"seq": seq, "type": "FEE", "amount": 5 if m >= 0 else 2_000_000, "record_ts": BASE + dt.timedelta(minutes=m)})
        events(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    start = {"checkpoint": os.path.join(root, "ck"), "trigger": AVAILABLE_NOW, "max_files_per_trigger": 1}
    jobs.start_velocity_alerts(spark, folder, out, **start).awaitTermination()
    assert [r["txn_count"] for r in last_of_each_window(spark, out, ALERT).collect()] == [5]
    start["checkpoint"] += "-large"
    jobs.start_large_transactions(spark, folder, large, large + "-bad", **start).awaitTermination()
    assert read_output(spark, large).count() == 1


def test_a_retried_batch_counts_once_downstream(spark, landed):
    root = tempfile.mkdtemp(prefix="ledgerline-retry-")
    out, notices, checkpoint = (os.path.join(root, n) for n in ("large", "notices", "ck"))
    start = {"checkpoint": checkpoint, "trigger": AVAILABLE_NOW}
    jobs.start_large_transactions(spark, landed["events"], out, out + "-bad", **start).awaitTermination()
    jobs.start_large_notices(spark, out, notices, checkpoint + "-notices", AVAILABLE_NOW).awaitTermination()
    stored = spark.read.parquet(notices).count()
    # As if the query had stopped after its write and before its commit.
    for name in os.listdir(os.path.join(checkpoint, "commits")):
        os.remove(os.path.join(checkpoint, "commits", name))
    jobs.start_large_transactions(spark, landed["events"], out, out + "-bad", **start).awaitTermination()
    jobs.start_large_notices(spark, out, notices, checkpoint + "-notices", AVAILABLE_NOW).awaitTermination()
    assert spark.read.parquet(notices).count() == stored > 0
    with pytest.raises(ValueError, match="another query's output"):
        jobs.start_large_transactions(spark, landed["events"], out, out + "-bad", checkpoint + "-new", AVAILABLE_NOW)


def test_decode_and_audit_streams(spark, landed):
    dec = os.path.join(landed["root"], "decoded")
    run_twice(lambda **kw: jobs.start_decode(spark, landed["wire"], dec, dec + "-bad", **kw),
              os.path.join(landed["root"], "ck-decode"))
    assert read_output(spark, dec).count() == batch_jobs.decode_transactions(spark, DATA).count()
    assert read_output(spark, dec + "-bad").count() == batch_jobs.malformed_records(spark, DATA).count()

    sends = os.path.join(landed["root"], "send-logs")
    run_twice(lambda **kw: jobs.start_send_status_events(spark, landed["events"], landed["acks"], sends, **kw),
              os.path.join(landed["root"], "ck-sends"))
    assert read_output(spark, sends).count() == batch_jobs.send_status_events(spark, DATA).count()

    audit_dir = os.path.join(landed["root"], "audit")
    q = jobs.start_audit_log(spark, {"send": sends}, audit_dir, os.path.join(landed["root"], "ck-audit"), AVAILABLE_NOW)
    q.awaitTermination()
    q = jobs.start_audit_log(spark, {"send": sends}, audit_dir, os.path.join(landed["root"], "ck-audit"), AVAILABLE_NOW)
    q.awaitTermination()
    stored = spark.read.parquet(audit_dir)
    assert stored.count() == stored.select("id").distinct().count() > 0


def test_sends_and_acknowledgements_meet_however_late(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-sends-")
    sent, acks, out = (os.path.join(root, n) for n in ("events", "acks", "logs"))

    def run(sends=(), acked=()):
        events(spark, [{"seq": s, "type": "FEE", "amount": 5} for s in sends]).coalesce(1).write.mode("append").parquet(sent)
        rows = [(s, s % 2 == 0, None, BASE) for s in acked]
        spark.createDataFrame(rows, SEND_ACKS_SCHEMA).coalesce(1).write.mode("append").parquet(acks)
        jobs.start_send_status_events(spark, sent, acks, out, os.path.join(root, "ck"), AVAILABLE_NOW, wait="1 second").awaitTermination()
        time.sleep(2.5)

    run(sends=[1, 2, 3], acked=[3, 4])
    run(sends=[5], acked=[101])
    run(sends=[6], acked=[102])  # by now 1, 2 and the acknowledgement of 4 have left the state
    alone = read_output(spark, os.path.join(root, "ck-alone/sent"))
    assert {1, 2} <= {r["seq"] for r in alone.collect()}
    run(sends=[4], acked=[1, 6])
    run(sends=[7], acked=[103])
    run(sends=[8], acked=[104])
    run(sends=[9], acked=[105])
    got = sorted((r["seq"], r["status"]) for r in read_output(spark, out).collect())
    assert got == [(1, "FAILED"), (3, "FAILED"), (4, "SENT"), (6, "SENT")]


def test_new_transactions_are_published_once(spark, landed):
    topic = os.path.join(landed["root"], "new-transactions")
    run_twice(lambda **kw: jobs.start_new_transactions(spark, landed["events"], topic, **kw), os.path.join(landed["root"], "ck-new"))
    schema = "source_partition int, seq bigint, transaction_id string, customer_id string, type string, amount decimal(15,2), status string"
    first = batch_jobs.stamp_new_transactions(spark, DATA, os.path.join(landed["root"], "stamped"))
    names = [c.split()[0] for c in schema.split(", ")]
    same_rows(values(spark, topic, schema), first.select(*names))
    stamped = first.count()
    assert first.filter("transaction_id is null or ts is null or status is null or not key <=> customer_id").count() == 0
    assert batch_jobs.stamp_new_transactions(spark, DATA, os.path.join(landed["root"], "stamped")).count() == stamped


def test_window_sums_are_merged_in_levels(spark, monkeypatch):
    monkeypatch.setattr(windows, "MERGED", 2)
    root = tempfile.mkdtemp(prefix="ledgerline-levels-")
    out, state = os.path.join(root, "out"), os.path.join(root, "state")
    for batch_id in range(9):
        rows = [{"seq": 2 * batch_id + k, "type": "FEE", "amount": 5, "record_ts": BASE + dt.timedelta(seconds=batch_id)} for k in (0, 1)]
        for _ in range(2 if batch_id in (3, 8) else 1):  # a retried batch counts once
            windows.publish_windows(events(spark, rows), batch_id, out, state, "late_5min",
                                    activity.velocity_counts, activity.merged_velocity_counts)
    counts = [r["txn_count"] for r in read_output(spark, out).orderBy("batch").select(F.from_json("value", "txn_count int").alias("v")).select("v.*").collect()]
    assert counts == [2 * (n + 1) for n in range(9)]
    assert [f.split("/")[-2] for f in windows.sum_folders(spark, state, 0, 9)] == ["sums-of-8", "sums"]
    assert [f.split("/")[-2] for f in windows.sum_folders(spark, state, 0, 7)] == ["sums-of-4", "sums-of-2", "sums"]


def test_rule_table_stream(spark, landed):
    rules_dir = os.path.join(landed["root"], "fresh-rules")
    assert jobs.publish_seed_rules(spark, rules_dir)
    assert not jobs.publish_seed_rules(spark, rules_dir)
    out = os.path.join(landed["root"], "rule-table")
    q = jobs.start_rule_table(spark, rules_dir, out, os.path.join(landed["root"], "ck-rules"), AVAILABLE_NOW)
    q.awaitTermination()
    got = read_output(spark, out)
    last = got.filter(F.col("batch") == got.agg(F.max("batch")).first()[0])
    assert sorted(r["type"] for r in last.collect()) == ["DEPOSIT", "PAYMENT", "TRANSFER", "WITHDRAWAL"]


def test_dataflow_and_notices(spark, landed):
    root = os.path.join(landed["root"], "flow")
    queries = start_dataflow(spark, landed["events"], landed["rules"], root, AVAILABLE_NOW)
    for q in queries.values():
        q.awaitTermination()
    large = read_output(spark, os.path.join(root, "large-transactions")).count()
    assert large == batch_jobs.large_transactions(spark, DATA).count()
    notices = os.path.join(root, "large-notices")
    q = jobs.start_large_notices(spark, os.path.join(root, "large-transactions"), notices,
                                 os.path.join(root, "checkpoints", "notices"), AVAILABLE_NOW)
    q.awaitTermination()
    assert spark.read.parquet(notices).count() == large
    summaries = os.path.join(root, "timeline-summaries")
    q = jobs.start_timeline_summaries(spark, os.path.join(root, "transaction-timeline"), summaries,
                                      os.path.join(root, "checkpoints", "summaries"), AVAILABLE_NOW)
    q.awaitTermination()
    assert spark.read.parquet(summaries).filter(F.col("last_updated_text") == "N/A").count() == 0


def test_processed_count_metric(spark, landed):
    listener = jobs.ProcessedCountListener()
    spark.streams.addListener(listener)
    try:
        stream = jobs.processed_count_stream(spark, landed["events"], max_files_per_trigger=1)
        q = stream.writeStream.format("noop").option("checkpointLocation", os.path.join(landed["root"], "ck-count")) \
            .trigger(availableNow=True).start()
        q.awaitTermination()
        time.sleep(2)
    finally:
        spark.streams.removeListener(listener)
    assert listener.total == batch_jobs.processed_count(spark, DATA).first()[0]


def test_timeline_entries_stream(spark, landed):
    out = os.path.join(landed["root"], "entries")
    run_twice(lambda **kw: jobs.start_timeline_entries(spark, landed["events"], out, **kw),
              os.path.join(landed["root"], "ck-entries"))
    cols = ["customer_id", "position", "transaction_id"]
    got = spark.read.parquet(out).select(*cols)
    want = batch_jobs.timeline_entries(spark, DATA).select(*cols)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
