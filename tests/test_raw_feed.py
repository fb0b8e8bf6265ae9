"""The raw feed as a stream: stopped after every single write and continued, it equals the batch operators."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.functions.risk import flag_large
from ledgerline.operators import ledger, rules
from ledgerline.sources import wire
from ledgerline.sources.tables import read_table
from ledgerline.streaming import feed

from .test_streaming import AVAILABLE_NOW, DATA, land

COLUMNS = ["source_partition", "seq", "outcome", "reason", "risk_score", "balance_after", "version"]


class Stopped(Exception):
    """Stands for a driver that is lost in the middle of a batch."""


def expected(spark):
    raw, accounts = read_table(spark, DATA, "txn_wire"), read_table(spark, DATA, "account_snapshots")
    scored = rules.score(rules.attach_rules_asof(flag_large(wire.decode_records(raw)), read_table(spark, DATA, "rule_changes")))
    posted = ledger.post_ledger(scored, accounts, [*ledger.POSTING_COLUMNS, "risk_score"])
    rows = posted.withColumnsRenamed({"status": "outcome", "failure_reason": "reason"}).select(*COLUMNS).collect()
    rows += [(r["source_partition"], r["seq"], "QUARANTINED", r["reason"], None, None, None) for r in wire.quarantine_malformed(raw).collect()]
    closing = ledger.closing_accounts(posted, accounts).select("customer_id", "balance", "version").collect()
    return sorted(map(tuple, rows), key=str), sorted(map(tuple, closing))


@pytest.mark.parametrize("merge_after", [1, 20])
def test_a_stop_after_any_write_loses_and_doubles_nothing(spark, monkeypatch, merge_after):
    root = tempfile.mkdtemp(prefix="ledgerline-feed-")
    landed, rule_changes = land(spark, "txn_wire", root, 3), land(spark, "rule_changes", root, 1)
    monkeypatch.setattr(feed, "MERGE_AFTER", merge_after)
    writes = {"left": 0}

    def stopping(write):
        def limited(*args):
            if not writes["left"]:
                raise Stopped
            writes["left"] -= 1
            return write(*args)

        return limited

    monkeypatch.setattr(feed, "write_batch", stopping(feed.write_batch))
    monkeypatch.setattr(feed, "commit", stopping(feed.commit))

    def run():
        query = feed.start_raw_feed(
            spark, landed, rule_changes, read_table(spark, DATA, "account_snapshots"), f"{root}/out", f"{root}/checkpoint",
            trigger=AVAILABLE_NOW, max_files_per_trigger=1,
        )
        query.awaitTermination()

    for allowed in (0, 1, 2, 3, 4, 7, 5):
        writes["left"] = allowed
        with pytest.raises(StreamingQueryException):
            run()
    writes["left"] = 1000
    run()
    run()  # nothing new
    outcomes, closing = expected(spark)
    assert sorted(map(tuple, feed.feed_outcomes(spark, f"{root}/out").select(*COLUMNS).collect()), key=str) == outcomes
    assert sorted(map(tuple, feed.feed_accounts(spark, f"{root}/out").select("customer_id", "balance", "version").collect())) == closing
    with pytest.raises(ValueError):
        feed.start_raw_feed(spark, landed, rule_changes, read_table(spark, DATA, "account_snapshots"), f"{root}/out", f"{root}/other")
    assert os.path.exists(f"{root}/out/manifests")
