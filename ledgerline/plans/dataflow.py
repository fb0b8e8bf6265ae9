"""The whole analytics dataflow as one batch run that writes every output.

The valid records are scored and stored once, grouped by customer: they are the
risk-evaluated output.  Every other output is then derived from that table and stored
as a versioned table under ``root``.
A run that was stopped goes on where it was: outputs that were written
completely are kept.  ``ledgerline.streaming.dataflow`` is the continuous form.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import RECORD_COLUMNS, RECORD_ID, distinct_records, is_large, is_valid
from ledgerline.operators import activity, reports, rules
from ledgerline.sources.sinks import has_version, read_version, write_version

ALERT_COLUMNS = ["key", "window_start", "window_end", "txn_count", "message", "severity"]
NOTICE_COLUMNS = ["key", "window_start", "window_end", "message", "severity"]
# What the windowed outputs read of a counted record.
WINDOWED_COLUMNS = ["key", *RECORD_ID, "record_ts", "amount"]

# Columns that a published record holds beside its JSON value, and those left out of it.
ENVELOPE_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp", "source_partition": "int", "seq": "bigint"}
UNPUBLISHED = [*ENVELOPE_COLUMNS, "key", "record_ts"]
# Each topic and the column that keys its records.
TOPICS = {
    "large-transactions": "key",
    "suspicious-transactions": "key",
    "transaction-stats": "key",
    "risk-evaluated-transactions": "key",
    "transaction-timeline": "customer_id",
}


def staged_records(events: DataFrame) -> DataFrame:
    """The valid records, each once, with the records of a customer side by side.

    The shuffle that drops copies also deals the records out by ranges of customer and offset.  Outputs per customer
    then combine most of their rows before they shuffle them, and a busy customer still spans several tasks.
    """
    records = events.filter(is_valid()).select(*RECORD_COLUMNS, "high_risk", "needs_approval")
    return distinct_records(records.repartitionByRange("customer_id", *reversed(RECORD_ID)))


def write_outputs(events: DataFrame, changes: DataFrame, root: str) -> dict[str, DataFrame]:
    """Writes every output to ``root/<output>`` and returns the stored tables.

    The risk-evaluated records come first, since they hold every field that the other outputs read.
    """
    spark = events.sparkSession

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        folder = f"{root.rstrip('/')}/{name}"
        if not has_version(spark, folder):
            write_version(build(), folder)
        return read_version(spark, folder)

    valid = stored("risk-evaluated-transactions", lambda: rules.score(
        rules.attach_rules_asof(flag_large(staged_records(events)), changes)).drop("has_rule", *rules.RULE_FIELDS))
    counted = valid.filter(~is_large() & F.col("key").isNotNull()).select(*RECORD_COLUMNS)
    timed = stored("counted-records", lambda: activity.with_lateness(counted.select(*WINDOWED_COLUMNS)))
    alerts = stored("suspicious-transactions", lambda: activity.velocity_alerts(
        activity.velocity_counts(timed.filter(~F.col("late_5min")))).select(*ALERT_COLUMNS))
    return {
        "large-transactions": stored("large-transactions", lambda: reports.large_transactions(valid)),
        "risk-evaluated-transactions": valid,
        "suspicious-transactions": alerts,
        "alert-notices": stored("alert-notices", lambda: alerts.select(*NOTICE_COLUMNS)),
        "transaction-stats": stored("transaction-stats", lambda: activity.hourly_stats(timed.filter(~F.col("late_hourly")))),
        "transaction-timeline": stored("transaction-timeline", lambda: activity.customer_timeline(valid)),
        "customer-balances": stored("customer-balances", lambda: activity.net_balance(counted).join(
            activity.recent_transactions(counted), "key")),
        "transactions-processed": valid,
    }


def run_dataflow(events: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Writes every output and returns each one's name and number of rows."""
    outputs = write_outputs(events, changes, root)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, counts)


def _property(column: str) -> str:
    """The JSON property of a column: camel case, but for two names that the topics' readers know."""
    head, *rest = column.split("_")
    return {"ts": "timestamp", "txn_count": "count"}.get(column, head + "".join(map(str.capitalize, rest)))


def _record(row: Callable[[str], Column], columns: list[str]) -> Column:
    """A JSON object of the columns; payload times are written to the second."""
    times = {"ts": "yyyy-MM-dd HH:mm:ss"}
    return F.struct(*[
        (F.date_format(row(c), times[c]) if c in times else row(c)).alias(_property(c)) for c in columns
    ])


def topic_records(events: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Writes every output, publishes those that have a topic as keyed JSON and returns what the topics hold."""
    spark, folder = events.sparkSession, f"{root.rstrip('/')}/topics"
    if not has_version(spark, folder):
        outputs = write_outputs(events, changes, root)
        topics = []
        for topic, key in TOPICS.items():
            df = outputs[topic]
            if "transactions" in df.columns:
                entries = F.transform("transactions", lambda e: _record(e.getField, activity.TIMELINE_FIELDS))
                df = df.withColumn("transactions", entries)
            value = F.to_json(_record(F.col, [c for c in df.columns if c not in UNPUBLISHED]), {"ignoreNullFields": "false"})
            envelope = [(F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in ENVELOPE_COLUMNS.items()]
            topics.append(df.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), *envelope, value.alias("value")))
        write_version(reduce(DataFrame.unionByName, topics), folder)
    return read_version(spark, folder)
