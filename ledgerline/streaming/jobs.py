"""Streaming jobs.  Each ``start_*`` function starts one checkpointed query and
returns it; ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what has landed and stop, or
``{"processingTime": "1 second"}`` to run continuously).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerline.functions.quality import invalid_reason
from ledgerline.functions.records import stamp_new
from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import is_large, is_valid
from ledgerline.operators import activity, audit, reports, rules
from ledgerline.schemas import (
    MONEY, MONEY_SUM, RULE_CHANGES_SCHEMA, SEND_ACKS_SCHEMA, TXN_EVENTS_SCHEMA, TXN_WIRE_SCHEMA,
)
from ledgerline.sources import wire
from ledgerline.sources.sinks import JSON_OPTIONS
from ledgerline.streaming import state as st
from ledgerline.streaming.io import COPY_DELAY, drop_copies, exists, keyed_json, read_output, read_topic, write_batch
from ledgerline.streaming.windows import publish_windows

ENVELOPE = ["key", "source_partition", "seq", "record_ts"]
CORE = ["transaction_id", "customer_id", "type", "amount", "ts", "status"]
KEYED_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", sink=None, path: str | None = None,
           fmt: str = "parquet", partition_by: list[str] | None = None, outputs: list[str] | None = None) -> StreamingQuery:
    """``outputs`` are the folders a sink writes its batches to."""
    spark = df.sparkSession
    for out in outputs or []:
        # A new query numbers its batches from 0 again and would take those there for its own.
        if exists(spark, f"{out}/batch={0:012d}") and not exists(spark, f"{checkpoint}/offsets"):
            raise ValueError(f"{out} holds another query's output; continue from its checkpoint or choose a new folder")
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def staged_events(spark: SparkSession, events_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transactions topic as a stream, each landed record once."""
    return drop_copies(read_topic(spark, events_dir, TXN_EVENTS_SCHEMA, max_files_per_trigger))


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """A keyed JSON output written by these jobs, read back as a stream."""
    return spark.readStream.schema(KEYED_SCHEMA).parquet(os.path.join(out_dir, "batch=*"))


def start_large_transactions(
    spark: SparkSession, events_dir: str, out_dir: str, quarantine_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish large valid records (flagged) as JSON keyed by customer; invalid
    records go to the quarantine with their reason."""
    src = staged_events(spark, events_dir, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        large = reports.large_transactions(batch.filter(is_valid()))
        write_batch(keyed_json(large, "customer_id"), out_dir, batch_id)
        bad = batch.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
        write_batch(bad.select(*ENVELOPE, *CORE, "reason"), quarantine_dir, batch_id)
        batch.unpersist()

    return _start(src, checkpoint, trigger, sink=sink, outputs=[out_dir, quarantine_dir])


RISK_VALUE_COLUMNS = ENVELOPE + CORE + ["high_risk", "needs_approval", "risk_score"]


def start_risk_evaluation(
    spark: SparkSession, events_dir: str, rules_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score valid records with the rules in force at their record time.

    The rule changelog folder is re-read for every micro-batch, so rule changes
    that landed since the last batch apply; the choice of rule depends only on
    record times, so a retried batch scores the same.
    """
    src = staged_events(spark, events_dir, max_files_per_trigger).filter(is_valid())

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = spark.read.schema(RULE_CHANGES_SCHEMA).parquet(rules_dir)
        scored = rules.score(rules.attach_rules_asof(flag_large(batch), changes))
        write_batch(keyed_json(scored.select(*RISK_VALUE_COLUMNS), "customer_id"), out_dir, batch_id)

    return _start(src, checkpoint, trigger, sink=sink, outputs=[out_dir])


def _counted(spark: SparkSession, events_dir: str, max_files: int | None) -> DataFrame:
    return staged_events(spark, events_dir, max_files).filter(is_valid() & ~is_large() & F.col("key").isNotNull())


def start_velocity_alerts(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alerts keyed by customer and 5-minute window, published again when a window's count grows.

    Rows are late by the batch job's rule.  Window sums are kept beside the checkpoint.
    """
    counted = _counted(spark, events_dir, max_files_per_trigger).select(*ENVELOPE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_windows(
            batch, batch_id, out_dir, f"{checkpoint}-windows", "late_5min",
            activity.velocity_counts, activity.merged_velocity_counts, activity.velocity_alerts,
        )

    return _start(counted, checkpoint, trigger, sink=sink, outputs=[out_dir])


def start_hourly_stats(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly statistics keyed by customer and window, rows up to 23 hours late kept by the batch job's rule."""
    counted = _counted(spark, events_dir, max_files_per_trigger).select(*ENVELOPE, "amount")

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_windows(
            batch, batch_id, out_dir, f"{checkpoint}-windows", "late_hourly", activity.hourly_stats, activity.merged_hourly_stats
        )

    return _start(counted, checkpoint, trigger, sink=sink, outputs=[out_dir])


RECENT_SCHEMA = "array<struct<seq:bigint,transaction_id:string,customer_id:string,type:string,amount:decimal(15,2),ts:timestamp_ntz,status:string>>"


def start_balance_state(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per key net balance and last ten rows, kept as keyed state across restarts."""
    rows = _counted(spark, events_dir, max_files_per_trigger).select(
        "key", "source_partition", "seq", *CORE, (F.col("amount") * 100).cast("long").alias("amount_cents")
    )
    updates = rows.groupBy("key").applyInPandasWithState(
        st.balance_update, st.BALANCE_OUT, st.BALANCE_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "key",
            (F.col("balance_cents").cast("decimal(30,0)") / 100).cast(MONEY_SUM).alias("balance"),
            F.from_json("recent", RECENT_SCHEMA).alias("recent"),
        )
        write_batch(out, out_dir, batch_id)

    return _start(updates, checkpoint, trigger, mode="update", sink=sink, outputs=[out_dir])


TIMELINE_ENTRY = "array<struct<transaction_id:string,customer_id:string,amount:decimal(15,2),type:string,ts:timestamp_ntz,status:string>>"


def start_customer_timeline(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per customer, the whole history of valid records, published keyed by customer on every change."""
    rows = staged_events(spark, events_dir, max_files_per_trigger).filter(is_valid()).select(
        "customer_id", "source_partition", "seq", "transaction_id", "amount", "type", "ts", "status"
    )
    updates = rows.groupBy("customer_id").applyInPandasWithState(
        st.timeline_update, st.TIMELINE_OUT, st.TIMELINE_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "customer_id", "txn_count", F.localtimestamp().alias("last_updated"),
            F.from_json("entries", TIMELINE_ENTRY).alias("transactions"),
        )
        write_batch(keyed_json(out, "customer_id"), out_dir, batch_id)

    return _start(updates, checkpoint, trigger, mode="update", sink=sink, outputs=[out_dir])


def start_timeline_entries(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The timeline as one row per entry with its position; the state per
    customer is a single counter, however long the history grows."""
    rows = staged_events(spark, events_dir, max_files_per_trigger).filter(is_valid()).select(
        "customer_id", "source_partition", "seq", "transaction_id", "amount", "type", "ts", "status"
    )
    carry = rows.schema
    entries = rows.groupBy("customer_id").applyInPandasWithState(
        st.make_entry_positions(carry.fieldNames()), st.entry_positions_schema(carry), st.ENTRY_COUNT_STATE,
        "append", GroupStateTimeout.NoTimeout,
    )
    return _start(entries.select("customer_id", "position", "transaction_id", "amount", "type", "ts", "status"),
                  checkpoint, trigger, path=out_dir)


class ProcessedCountListener(StreamingQueryListener):
    """Keeps the latest ``transactions.processed`` metric of a query.

    A failure while reading the metric is recorded and never reaches the query.
    """

    def __init__(self, name: str = "transactions.processed"):
        self.name = name
        self.total = 0
        self.errors = 0

    def onQueryStarted(self, event):
        return None

    def onQueryProgress(self, event):
        try:
            metrics = event.progress.observedMetrics.get(self.name)
            if metrics is not None:
                self.total += int(metrics["processed_count"])
        except Exception:
            self.errors += 1

    def onQueryIdle(self, event):
        return None

    def onQueryTerminated(self, event):
        return None


def processed_count_stream(spark: SparkSession, events_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid records with a per-batch ``transactions.processed`` count attached as an observed metric."""
    valid = staged_events(spark, events_dir, max_files_per_trigger).filter(is_valid())
    return valid.observe("transactions.processed", F.count(F.lit(1)).alias("processed_count"))


def _ledger_rows(spark: SparkSession, events_dir: str, accounts: DataFrame, max_files: int | None) -> DataFrame:
    valid = staged_events(spark, events_dir, max_files).filter(is_valid()).select(*ENVELOPE, *CORE)
    opening = accounts.select(
        "customer_id",
        (F.col("balance") * 100).cast("long").alias("_open_cents"),
        F.col("version").cast("long").alias("_open_version"),
    )
    return valid.join(opening, "customer_id", "left").withColumn("_cents", (F.col("amount") * 100).cast("long"))


def start_account_postings(
    spark: SparkSession, events_dir: str, accounts: DataFrame, logs_dir: str, account_changes_dir: str,
    checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Post every valid record to its customer's account in arrival order.

    The stream is grouped by customer, so each account has one writer; its
    balance and version live in keyed state, seeded from ``accounts`` on first
    sight.  Each micro-batch writes its outcomes (the transaction-logs output)
    and the accounts it changed (a new version of the account table) to folders
    named by batch id, so a retried batch replaces its own output and no posting
    is applied twice by a retry.
    """
    rows = _ledger_rows(spark, events_dir, accounts, max_files_per_trigger)
    carry = T.StructType([f for f in rows.schema.fields if f.name in ENVELOPE + CORE])
    carry_names = [f.name for f in carry.fields]
    outcomes = rows.groupBy("customer_id").applyInPandasWithState(
        st.make_ledger_update(carry_names), st.ledger_output_schema(carry), st.LEDGER_STATE, "append",
        GroupStateTimeout.NoTimeout,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        out = batch.select(
            *[c for c in carry_names if c != "status"],
            F.when(F.col("accepted"), F.lit("COMPLETED")).otherwise(F.lit("FAILED")).alias("status"),
            "failure_reason",
            (F.col("balance_after_cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("balance_after"),
            "version",
        )
        write_batch(out, logs_dir, batch_id)
        changed = (
            out.filter(F.col("version").isNotNull())
            .groupBy("customer_id")
            .agg(F.max_by(F.struct("balance_after", "version", "ts"), F.struct("seq", "source_partition")).alias("_l"))
            .select("customer_id", F.col("_l.balance_after").alias("balance"), F.col("_l.version").alias("version"),
                    F.col("_l.ts").alias("last_transaction_time"))
        )
        write_batch(changed, account_changes_dir, batch_id)
        batch.unpersist()

    return _start(outcomes, checkpoint, trigger, sink=sink, outputs=[logs_dir, account_changes_dir])


def accounts_as_of(spark: SparkSession, base: DataFrame, account_changes_dir: str, batch_id: int | None = None) -> DataFrame:
    """The account table as of a batch: the base snapshot overlaid with the last
    change of each account up to ``batch_id`` (all batches when None)."""
    changes = spark.read.parquet(account_changes_dir)
    if batch_id is not None:
        changes = changes.filter(F.col("batch") <= batch_id)
    last = changes.groupBy("customer_id").agg(
        F.max_by(F.struct("balance", "version", "last_transaction_time"), F.struct("batch", "version")).alias("_c")
    )
    return base.join(last, "customer_id", "left").select(
        "customer_id", "name",
        F.coalesce("_c.balance", "balance").cast(MONEY).alias("balance"),
        F.coalesce("_c.version", "version").alias("version"),
        F.coalesce("_c.last_transaction_time", "last_transaction_time").alias("last_transaction_time"),
    )


SENT_COLUMNS = ["source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts"]
SEND_EVENT_COLUMNS = ["source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts", "status"]


def start_send_status_events(
    spark: SparkSession, events_dir: str, acks_dir: str, logs_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, wait: str = COPY_DELAY,
) -> StreamingQuery:
    """Send status events, from the streams of records and of acknowledgements in either order.

    Each side waits in state for the other.  What is still alone after ``wait`` moves to a table beside
    the checkpoint, where later arrivals find it, so no pair is lost and the topic is read once.
    Time passes with the slower of both streams: while one stands still, the other's rows stay in state.
    Records of several partitions that share an offset share its acknowledgement, if they are read within ``wait`` of it.
    """
    sent = read_topic(spark, events_dir, TXN_EVENTS_SCHEMA, max_files_per_trigger).select(*SENT_COLUMNS)
    acks = read_topic(spark, acks_dir, SEND_ACKS_SCHEMA, max_files_per_trigger).select(F.col("seq").alias("acked_seq"), "delivered", "acked_at")
    sent = drop_copies(sent, delay=wait, read_at="sent_read_at")
    acks = drop_copies(acks, ("acked_seq",), delay=wait, read_at="ack_read_at")
    near = F.expr(f"ack_read_at between sent_read_at - interval {wait} and sent_read_at + interval {wait}")
    pairs = sent.join(acks, (F.col("seq") == F.col("acked_seq")) & near, "full_outer").drop("sent_read_at", "ack_read_at")
    alone_sent, alone_acks = f"{checkpoint}-alone/sent", f"{checkpoint}-alone/acknowledgements"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        found = batch.filter("seq is not null and acked_seq is not null")
        new_sent = batch.filter("acked_seq is null").select(*SENT_COLUMNS)
        new_acks = batch.filter("seq is null").select("acked_seq", "delivered", "acked_at")
        write_batch(new_sent, alone_sent, batch_id)
        write_batch(new_acks, alone_acks, batch_id)
        same = F.col("seq") == F.col("acked_seq")
        if not new_acks.isEmpty():
            earlier = read_output(spark, alone_sent).filter(F.col("batch") <= batch_id).drop("batch")
            found = found.unionByName(earlier.join(new_acks, same))
        if not new_sent.isEmpty():
            earlier = read_output(spark, alone_acks).filter(F.col("batch") < batch_id).drop("batch")
            found = found.unionByName(new_sent.join(earlier, same))
        write_batch(audit.acknowledged(found), logs_dir, batch_id)
        batch.unpersist()

    return _start(pairs, checkpoint, trigger, sink=sink, outputs=[logs_dir])


def start_new_transactions(
    spark: SparkSession, incoming_dir: str, topic_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stamp incoming transactions with what they lack and publish each once, as JSON keyed by customer."""
    incoming = staged_events(spark, incoming_dir, max_files_per_trigger).select(*SENT_COLUMNS, "status")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(keyed_json(stamp_new(batch), "customer_id"), topic_dir, batch_id)

    return _start(incoming, checkpoint, trigger, sink=sink, outputs=[topic_dir])


def start_audit_log(
    spark: SparkSession, logs_dirs: dict[str, str], audit_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every lifecycle event to the audit table, partitioned by date.

    ``logs_dirs`` maps an event origin (``send``, ``posting``) to the folder its
    events are written to.  The file sink commits each micro-batch once, so a
    restart neither loses nor repeats stored rows.
    """
    parts = []
    for origin, path in logs_dirs.items():
        schema = spark.read.parquet(path).schema
        s = spark.readStream.schema(schema).parquet(path).select(*SEND_EVENT_COLUMNS, F.lit(origin).alias("origin"))
        parts.append(s)
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    rows = audit.to_audit_rows(events).withColumn("date", F.to_date("transaction_time"))
    return _start(rows, checkpoint, trigger, path=audit_dir, partition_by=["date"])


def start_decode(
    spark: SparkSession, wire_dir: str, decoded_dir: str, quarantine_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode raw JSON records into a staging table; the rest go to the quarantine with a reason."""
    src = drop_copies(read_topic(spark, wire_dir, TXN_WIRE_SCHEMA, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = wire.parse_wire(batch).persist()
        write_batch(parsed.filter(F.col("reason").isNull()).select(*wire.DECODED_COLUMNS), decoded_dir, batch_id)
        write_batch(
            parsed.filter(F.col("reason").isNotNull()).select(*ENVELOPE, "value", "reason"), quarantine_dir, batch_id
        )
        parsed.unpersist()

    return _start(src, checkpoint, trigger, sink=sink, outputs=[decoded_dir, quarantine_dir])


def publish_seed_rules(spark: SparkSession, rules_dir: str) -> bool:
    """Write the four seed rules to an empty rule changelog folder; True when written."""
    try:
        existing = spark.read.schema(RULE_CHANGES_SCHEMA).parquet(rules_dir).limit(1).count()
    except Exception:
        existing = 0
    if existing:
        return False
    rules.seed_rule_changes(spark).write.mode("append").parquet(rules_dir)
    return True


def start_rule_table(
    spark: SparkSession, rules_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the current rule table as the changelog streams in (one snapshot per batch)."""
    changes = read_topic(spark, rules_dir, RULE_CHANGES_SCHEMA)
    latest = (
        changes.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "rule"), "seq").alias("last"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("key", "last.seq", F.col("last.rule").alias("rule"))
        write_batch(rules.latest_rules(table), out_dir, batch_id)

    return _start(latest, checkpoint, trigger, mode="complete", sink=sink, outputs=[out_dir])


def _consume(spark: SparkSession, in_dir: str, schema: str, columns: list, out_dir: str, checkpoint: str,
             trigger: dict | None) -> StreamingQuery:
    values = published(spark, in_dir).select(F.from_json("value", schema, JSON_OPTIONS).alias("v")).select("v.*")
    return _start(values.select(*columns), checkpoint, trigger, path=out_dir)


def start_large_notices(spark: SparkSession, large_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Notices (id, customer, amount) from the large-transactions output."""
    schema = "source_partition int, seq bigint, transaction_id string, customer_id string, amount decimal(15,2)"
    return _consume(spark, large_dir, schema, ["source_partition", "seq", "transaction_id", "customer_id", "amount"],
                    out_dir, checkpoint, trigger)


def start_risk_notices(spark: SparkSession, risk_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Notices (id, customer, type, score) from the risk-evaluated output."""
    schema = "source_partition int, seq bigint, transaction_id string, customer_id string, type string, risk_score double"
    return _consume(spark, risk_dir, schema, ["source_partition", "seq", "transaction_id", "customer_id", "type", "risk_score"],
                    out_dir, checkpoint, trigger)


def start_alert_notices(spark: SparkSession, alerts_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """One notice per alert window from the alerts output, however often the alert was updated."""
    schema = T.StructType().add("key", "string").add("window_start", "timestamp").add("window_end", "timestamp").add("value", "string")
    alerts = drop_copies(read_topic(spark, os.path.join(alerts_dir, "batch=*"), schema), ("key", "window_start"))
    value = F.from_json("value", "message string, severity string")
    return _start(alerts.select("key", "window_start", "window_end", value.alias("v")).select("key", "window_start", "window_end", "v.*"),
                  checkpoint, trigger, path=out_dir)


def start_timeline_summaries(spark: SparkSession, timeline_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Customer, entry count and last-update text from the timeline output."""
    values = published(spark, timeline_dir).select(
        F.from_json("value", f"customer_id string, last_updated timestamp_ntz, transactions {TIMELINE_ENTRY}",
                    JSON_OPTIONS).alias("v")
    ).select("v.*")
    return _start(activity.timeline_summary(values), checkpoint, trigger, path=out_dir)
