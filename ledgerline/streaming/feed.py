"""The raw JSON feed posted to accounts as it arrives.

One query decodes each micro-batch and writes, committed together:

``quarantine``                   records that do not decode, unchanged, with a reason
``risk-evaluated-transactions``  scored transactions as JSON keyed by customer
``transaction-logs``             each posting's outcome as JSON keyed by customer
``accounts``                     the accounts that the batch changed

The account table is the last merged table and the changes since.  After
``MERGE_AFTER`` batches with changes they are merged anew, so a batch reads a bounded number of folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.risk import flag_large
from ledgerline.operators import ledger, rules
from ledgerline.schemas import MONEY, RULE_CHANGES_SCHEMA, TXN_WIRE_SCHEMA
from ledgerline.sources import wire
from ledgerline.sources.sinks import JSON_OPTIONS
from ledgerline.streaming.commits import commit, committed, last_committed, read_committed
from ledgerline.streaming.io import batch_folder, drop_copies, exists, keyed_json, read_topic, write_batch

MERGE_AFTER = 20
ACCOUNT_COLUMNS = ["customer_id", "name", "balance", "version", "last_transaction_time"]
OUTCOME_SCHEMA = (
    "source_partition int, seq bigint, status string, failure_reason string, transaction_id string, customer_id string, "
    "type string, amount decimal(15,2), risk_score double, balance_after decimal(15,2), version bigint"
)


def _current(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The account table from a merged table and later changes.  Every change has a higher version."""
    rows = spark.read.parquet(*folders).select(*ACCOUNT_COLUMNS)
    if len(folders) == 1:
        return rows
    return rows.groupBy("customer_id").agg(F.max_by(F.struct(*ACCOUNT_COLUMNS), "version").alias("last")).select("last.*")


def feed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table as the last committed batch left it."""
    last = last_committed(spark, root)
    return _current(spark, committed(spark, root, last)["accounts"] if last is not None else [f"{root}/accounts-at-start"])


def feed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of the committed batches: posted (COMPLETED or FAILED) or QUARANTINED, with the reason."""
    posted = read_committed(spark, root, "transaction-logs").select(F.from_json("value", OUTCOME_SCHEMA, JSON_OPTIONS).alias("v")).select("v.*")
    refused = read_committed(spark, root, "quarantine").select("source_partition", "seq", F.lit("QUARANTINED").alias("status"), F.col("reason").alias("failure_reason"))
    return posted.unionByName(refused, allowMissingColumns=True).withColumnsRenamed({"status": "outcome", "failure_reason": "reason"})


def start_raw_feed(
    spark: SparkSession, wire_path: str, rules_path: str, accounts: DataFrame, root: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Post the records of the raw feed to ``accounts`` as they land.

    Postings apply in offset order within a micro-batch, and batches apply in the order in which they
    land.  A query that starts again with its ``checkpoint`` and ``root`` goes on where it stopped.
    """
    if not exists(spark, f"{checkpoint}/offsets") and last_committed(spark, root) is not None:
        raise ValueError(f"{root} holds another query's output; continue from its checkpoint or choose a new folder")
    if not exists(spark, f"{root}/accounts-at-start/_SUCCESS"):
        accounts.select(*ACCOUNT_COLUMNS).write.mode("overwrite").parquet(f"{root}/accounts-at-start")
    records = drop_copies(read_topic(spark, wire_path, TXN_WIRE_SCHEMA, max_files_per_trigger))

    def post(batch: DataFrame, batch_id: int) -> None:
        folders = committed(spark, root, batch_id - 1)["accounts"] if batch_id else [f"{root}/accounts-at-start"]
        parsed = wire.parse_wire(batch).persist()
        if batch_id and not parsed.count():
            if committed(spark, root, batch_id) is None:
                commit(spark, root, batch_id, {"accounts": folders})
            parsed.unpersist()
            return
        decoded = parsed.filter(F.col("reason").isNull()).select(*wire.DECODED_COLUMNS)
        scored = rules.score(rules.attach_rules_asof(flag_large(decoded), spark.read.schema(RULE_CHANGES_SCHEMA).parquet(rules_path)))
        named = decoded.select("customer_id").distinct()
        before = _current(spark, folders).join(named, "customer_id", "left_semi").persist()
        carried = [*ledger.POSTING_COLUMNS, "high_risk", "needs_approval", "risk_score"]
        posted = ledger.post_ledger(scored, before, carried, busy=ledger.busy_customers(decoded)).persist()

        write_batch(parsed.filter(F.col("reason").isNotNull()).select("key", "source_partition", "seq", "record_ts", "value", "reason"), f"{root}/quarantine", batch_id)
        write_batch(keyed_json(scored.select(*carried), "customer_id"), f"{root}/risk-evaluated-transactions", batch_id)
        write_batch(keyed_json(posted.drop("balance_before", "accepted"), "customer_id"), f"{root}/transaction-logs", batch_id)
        after = ledger.closing_accounts(posted, before).join(before.select("customer_id", F.col("version").alias("old")), "customer_id")
        changed = after.filter(F.col("version") > F.col("old")).select(*ACCOUNT_COLUMNS)
        write_batch(changed.withColumn("balance", F.col("balance").cast(MONEY)), f"{root}/accounts", batch_id)
        folders = [*folders, batch_folder(f"{root}/accounts", batch_id)]
        if len(folders) > MERGE_AFTER:
            write_batch(_current(spark, folders), f"{root}/accounts-merged", batch_id)
            folders = [batch_folder(f"{root}/accounts-merged", batch_id)]
        if committed(spark, root, batch_id) is None:
            commit(spark, root, batch_id, {"accounts": folders})
        for df in (posted, before, parsed):
            df.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).foreachBatch(post).start()
