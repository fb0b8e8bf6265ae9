"""Lifecycle events and the audit log.

Two services report on one transaction: the sender (SENT, or FAILED when the
send reported an error) and the ledger (COMPLETED or FAILED).  Both streams land
in one log, so a delivered transaction has two events, in either order.  The
audit table stores one row per event; it is append-only and never de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.validity import distinct_records
from ledgerline.schemas import MONEY, MONEY_SUM

EVENT_COLUMNS = ["source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts", "status"]


def generated_id(*parts: str | Column) -> Column:
    """A stable UUID-shaped id from the given columns; a rerun gives the same id."""
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    h = F.sha2(F.concat_ws("|", *cols), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def send_status_events(events: DataFrame, acks: DataFrame) -> DataFrame:
    """One event per acknowledged record: SENT when delivered, else FAILED.

    Every record counts, valid or not.  A record without an id gets a stable one
    derived from its envelope.  ``event_time`` is the acknowledgement time.

    Copies are dropped after the join, which has brought them together by offset already.
    """
    records = events.select("source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts")
    acked = acks.dropDuplicates(["seq"]).select("seq", "delivered", "acked_at")
    return acknowledged(distinct_records(records.join(acked, "seq")))


def acknowledged(pairs: DataFrame) -> DataFrame:
    """The send status events of records joined to their acknowledgements."""
    return pairs.select(
        "source_partition",
        "seq",
        F.coalesce(F.col("transaction_id"), generated_id(F.lit("send"), "source_partition", "seq")).alias("transaction_id"),
        "customer_id",
        "type",
        "amount",
        "ts",
        F.when(F.col("delivered"), F.lit("SENT")).otherwise(F.lit("FAILED")).alias("status"),
        F.col("acked_at").alias("event_time"),
    )


def lifecycle_events(send_events: DataFrame, posting_rows: DataFrame) -> DataFrame:
    """All send and posting events in one table (UNION ALL), tagged with their origin."""
    sends = send_events.select(*EVENT_COLUMNS, F.lit("send").alias("origin"))
    posts = posting_rows.select(*EVENT_COLUMNS, F.lit("posting").alias("origin"))
    return sends.unionByName(posts)


def to_audit_rows(events: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Audit rows of events with all six fields present; others give no row.

    ``id`` is derived from the event's origin and envelope, so it is unique and
    the same on a rerun; ``created_at`` is the storing time.
    """
    created = created_at if created_at is not None else F.localtimestamp()
    required = ["transaction_id", "customer_id", "type", "amount", "status", "ts"]
    return events.dropna(subset=required).select(
        generated_id("origin", "source_partition", "seq").alias("id"),
        "transaction_id",
        "customer_id",
        F.col("type").alias("transaction_type"),
        F.col("amount").cast(MONEY).alias("amount"),
        "status",
        F.lit(None).cast("string").alias("error_message"),
        F.col("ts").alias("transaction_time"),
        created.alias("created_at"),
    )


def logs_by_customer(audit: DataFrame, customer_id: str) -> DataFrame:
    return audit.filter(F.col("customer_id") == F.lit(customer_id))


def logs_between(audit: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with ``start <= transaction_time <= end`` (wall-clock bounds, both inclusive)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return audit.filter((F.col("transaction_time") >= lo) & (F.col("transaction_time") <= hi))


def logs_by_status(audit: DataFrame, status: str) -> DataFrame:
    return audit.filter(F.col("status") == F.lit(status))


def daily_counts(audit: DataFrame) -> DataFrame:
    """Per day of transaction time and status: events, distinct transactions, amount."""
    return audit.groupBy(F.to_date("transaction_time").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
    )


def stuck_transactions(audit: DataFrame) -> DataFrame:
    """Transactions with a SENT row and no COMPLETED or FAILED row."""
    per_txn = audit.groupBy("transaction_id").agg(
        F.count(F.when(F.col("status") == "SENT", 1)).alias("sent_rows"),
        F.count(F.when(F.col("status").isin("COMPLETED", "FAILED"), 1)).alias("_outcomes"),
        F.min_by(F.struct("customer_id", "transaction_type"), F.when(F.col("status") == "SENT", F.col("id"))).alias("_first"),
        F.min(F.when(F.col("status") == "SENT", F.col("created_at"))).alias("first_sent_at"),
    )
    return per_txn.filter((F.col("sent_rows") > 0) & (F.col("_outcomes") == 0)).select(
        "transaction_id",
        F.col("_first.customer_id").alias("customer_id"),
        F.col("_first.transaction_type").alias("transaction_type"),
        "first_sent_at",
        "sent_rows",
    )


def sample_by_status(audit: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row id and the seed, so the same rows are kept on
    every rerun whatever the partitioning; each status is sampled at the same rate.
    """
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return audit.filter(u < F.lit(fraction))
