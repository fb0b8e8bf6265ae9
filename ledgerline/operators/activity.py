"""Per-customer activity: net balance, recent transactions, velocity windows,
hourly statistics, late rows and the customer timeline.

The keyed aggregates count only *counted* rows (valid, normal, with a record
key; see ``functions.validity.counted_records``) and group by the record key as
exact text.  Windows are tumbling, epoch-aligned and half-open on record time.

Late rows.  Within each source partition, in offset order, *stream time* is the
greatest record time of counted rows so far, the current row included.  A row
is dropped from a window aggregate when ``window_end + grace <= stream time``;
the grace is 0 for the 5-minute velocity window and 23 hours for the hourly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import MICROS_PER_HOUR, instant_micros
from ledgerline.functions.validity import counted_records, is_large
from ledgerline.operators.ordered import DEFAULT_BLOCK_ROWS, running_max_along, running_position, running_sum_along
from ledgerline.schemas import MONEY, MONEY_SUM

VELOCITY_WINDOW = "5 minutes"
VELOCITY_WINDOW_MICROS = 5 * 60 * 1_000_000
VELOCITY_THRESHOLD = 5
ALERT_MESSAGE = "Suspicious Activity Detected"
ALERT_SEVERITY = "HIGH"
HOURLY_WINDOW = "1 hour"
HOURLY_GRACE_MICROS = 23 * MICROS_PER_HOUR
RECENT_LIMIT = 10


def net_balance(counted: DataFrame) -> DataFrame:
    """Per key: DEPOSIT adds, WITHDRAWAL subtracts, other types add nothing."""
    signed = (
        F.when(F.col("type") == "DEPOSIT", F.col("amount"))
        .when(F.col("type") == "WITHDRAWAL", -F.col("amount"))
        .otherwise(F.lit(0).cast(MONEY))
    )
    return counted.groupBy("key").agg(F.sum(signed).cast(MONEY_SUM).alias("balance"))


def net_balance_history(counted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The key's net balance after each counted row, in offset order."""
    signed = (
        F.when(F.col("type") == "DEPOSIT", F.col("amount"))
        .when(F.col("type") == "WITHDRAWAL", -F.col("amount"))
        .otherwise(F.lit(0).cast(MONEY))
    )
    rows = counted.select("key", "source_partition", "seq", "type", "amount")
    return running_sum_along(rows, ["key"], ["seq", "source_partition"], signed, "balance_after", block_rows).select(
        "key", "source_partition", "seq", "type", "amount", F.col("balance_after").cast(MONEY_SUM).alias("balance_after")
    )


def recent_transactions(counted: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Per key, the last ``limit`` counted rows by offset, oldest first.

    ``row_number() <= limit`` is planned with a partial group limit before the
    shuffle, so a hot key sends at most ``limit`` rows per map task.
    """
    w = Window.partitionBy("key").orderBy(F.desc("seq"), F.desc("source_partition"))
    entry = F.struct("seq", "source_partition", "transaction_id", "customer_id", "type", "amount", "ts", "status")
    return (
        counted.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= limit)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(entry)).alias("_recent"))
        .select(
            "key",
            F.transform(
                "_recent",
                lambda e: F.struct(
                    e["seq"].alias("seq"),
                    e["transaction_id"].alias("transaction_id"),
                    e["customer_id"].alias("customer_id"),
                    e["type"].alias("type"),
                    e["amount"].alias("amount"),
                    e["ts"].alias("ts"),
                    e["status"].alias("status"),
                ),
            ).alias("recent"),
        )
    )


def balance_state(events: DataFrame) -> DataFrame:
    """Net balance and the last ten counted rows per key."""
    counted = counted_records(events)
    return net_balance(counted).join(recent_transactions(counted), "key")


def with_stream_time(counted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``stream_time``: running max of record time per source partition by offset."""
    return running_max_along(
        counted, ["source_partition"], ["seq"], "record_ts", "stream_time", block_rows
    )


def _window_end_micros(size_micros: int) -> F.Column:
    m = instant_micros("record_ts")
    return (F.floor(m / F.lit(size_micros)) + F.lit(1)) * F.lit(size_micros)


def with_lateness(counted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, before: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time``, ``late_5min`` and ``late_hourly`` to counted rows.

    ``before`` holds the ``stream_time`` that each source partition had reached before these rows.
    """
    st = instant_micros("stream_time")
    timed = with_stream_time(counted, block_rows)
    if before is not None:
        reached = before.select("source_partition", F.col("stream_time").alias("_reached"))
        timed = timed.join(reached, "source_partition", "left").withColumn("stream_time", F.greatest("stream_time", "_reached")).drop("_reached")
    return timed.withColumns({
        "late_5min": _window_end_micros(VELOCITY_WINDOW_MICROS) <= st,
        "late_hourly": _window_end_micros(MICROS_PER_HOUR) + F.lit(HOURLY_GRACE_MICROS) <= st,
    })


def _window_cols(size: str) -> list:
    w = F.window("record_ts", size)
    return [w.start.alias("window_start"), w.end.alias("window_end")]


def velocity_counts(kept: DataFrame, per_record: bool = False) -> DataFrame:
    """Rows per key and 5-minute window (rows already cleared of late ones).

    ``per_record`` keeps every row, with its offset and the count of its window, so that nothing has to be joined back.
    """
    count = F.count(F.lit(1))
    if per_record:
        rows = kept.select("key", "source_partition", "seq", *_window_cols(VELOCITY_WINDOW))
        return rows.withColumn("txn_count", count.over(Window.partitionBy("key", "window_start")))
    return (
        kept.select("key", *_window_cols(VELOCITY_WINDOW))
        .groupBy("key", "window_start", "window_end")
        .agg(count.alias("txn_count"))
    )


def merged_velocity_counts(parts: DataFrame) -> DataFrame:
    """Counts of the same windows from several parts of the log, added up."""
    return parts.groupBy("key", "window_start", "window_end").agg(F.sum("txn_count").alias("txn_count"))


def velocity_alerts(counts: DataFrame, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Windows with at least ``threshold`` rows, as alerts."""
    return counts.filter(F.col("txn_count") >= threshold).withColumns({
        "message": F.lit(ALERT_MESSAGE),
        "severity": F.lit(ALERT_SEVERITY),
    })


def velocity_alert_updates(
    kept: DataFrame, threshold: int = VELOCITY_THRESHOLD, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """One alert per row that brings its window's running count to ``threshold`` or more.

    The running count is a position within (key, window) by offset, computed in
    offset blocks so that one very busy window is spread over many tasks.
    """
    rows = kept.select("key", "source_partition", "seq", *_window_cols(VELOCITY_WINDOW))
    return (
        running_position(rows, ["key", "window_start"], ["seq", "source_partition"], "running_count", block_rows)
        .filter(F.col("running_count") >= threshold)
        .select("key", "window_start", "window_end", "source_partition", "seq", "running_count")
    )


def hourly_stats(kept: DataFrame) -> DataFrame:
    """Total, count, max (at least 0) and min of amounts per key and record-time hour."""
    return (
        kept.select("key", "amount", *_window_cols(HOURLY_WINDOW))
        .groupBy("key", "window_start", "window_end")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
            F.count(F.lit(1)).alias("txn_count"),
            F.greatest(F.max("amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("max_amount"),
            F.min("amount").cast(MONEY).alias("min_amount"),
        )
    )


def merged_hourly_stats(parts: DataFrame) -> DataFrame:
    """Statistics of the same hours from several parts of the log, merged."""
    return parts.groupBy("key", "window_start", "window_end").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("txn_count").alias("txn_count"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
    )


def velocity_window_counts(events: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    kept = with_lateness(counted_records(events), block_rows).filter(~F.col("late_5min"))
    return velocity_counts(kept)


def hourly_window_stats(events: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    kept = with_lateness(counted_records(events), block_rows).filter(~F.col("late_hourly"))
    return hourly_stats(kept)


def late_records(events: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Counted rows that either window drops as late, with the stream time that did it."""
    return (
        with_lateness(counted_records(events), block_rows)
        .filter(F.col("late_5min") | F.col("late_hourly"))
        .select("key", "source_partition", "seq", "record_ts", "stream_time", "late_5min", "late_hourly")
    )


TIMELINE_FIELDS = ["transaction_id", "customer_id", "amount", "type", "ts", "status"]


def customer_timeline(valid: DataFrame) -> DataFrame:
    """Per payload customer, every valid record in arrival order as one array.

    The array holds a customer's whole history, as the timeline output does;
    ``timeline_entries`` is the row-per-entry form for very long histories.
    ``last_updated`` is the latest record time of the customer, on the UTC wall clock.
    """
    entry = F.struct("seq", "source_partition", *TIMELINE_FIELDS)
    return (
        valid.groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("_h"),
            F.max("record_ts").alias("_last"),
        )
        .select(
            "customer_id",
            F.size("_h").cast("long").alias("txn_count"),
            F.to_timestamp_ntz(F.date_format(F.col("_last"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("last_updated"),
            F.transform("_h", lambda e: F.struct(*[e[c].alias(c) for c in TIMELINE_FIELDS])).alias("transactions"),
        )
    )


def timeline_parts(entries: DataFrame, size: int = 100) -> DataFrame:
    """The timeline in rows of at most ``size`` entries, so that no history forms one huge row.

    ``entries`` has the timeline fields and each entry's 1-based ``position``.  A
    full part never changes when later records arrive.
    """
    part = F.floor((F.col("position") - 1) / F.lit(size)) + 1
    grouped = entries.groupBy("customer_id", part.cast("long").alias("part")).agg(
        F.min("position").alias("first_position"),
        F.count(F.lit(1)).alias("entry_count"),
        F.sort_array(F.collect_list(F.struct("position", F.struct(*TIMELINE_FIELDS).alias("entry")))).alias("_entries"),
    )
    return grouped.select("customer_id", "part", "first_position", "entry_count", F.col("_entries.entry").alias("transactions"))


def records_in_alerts(kept: DataFrame) -> DataFrame:
    """``source_partition`` and ``seq`` of every counted record in a window that alerts (late rows already dropped)."""
    keyed = kept.filter(F.col("key").isNotNull())
    return velocity_alerts(velocity_counts(keyed, per_record=True)).select("source_partition", "seq")


def timeline_summary(timeline: DataFrame) -> DataFrame:
    """Customer, number of entries and the last update as text, or ``N/A``."""
    return timeline.select(
        "customer_id",
        F.size("transactions").cast("long").alias("txn_count"),
        F.coalesce(F.date_format("last_updated", "yyyy-MM-dd HH:mm:ss"), F.lit("N/A")).alias("last_updated_text"),
    )


def alerts_after_large(valid: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each large record with a key: alert windows of the same key starting in
    ``[record_ts, record_ts + 1 hour)``.

    Both sides are keyed by (key, UTC hour); a record looks at its own hour and
    the next, so each record meets at most 24 candidate windows instead of all
    windows of its key.
    """
    hour = F.lit(MICROS_PER_HOUR)
    large = valid.filter(is_large() & F.col("key").isNotNull()).select(
        "source_partition", "seq", "key", "record_ts", "amount",
        F.floor(instant_micros("record_ts") / hour).alias("_h"),
    )
    probes = large.select("*", F.explode(F.array(F.col("_h"), F.col("_h") + 1)).alias("bucket"))
    starts = alerts.select(
        F.col("key").alias("_akey"), "window_start",
        F.floor(instant_micros("window_start") / hour).alias("bucket"),
    )
    matched = probes.join(
        starts,
        (probes["key"] == starts["_akey"])
        & (probes["bucket"] == starts["bucket"])
        & (starts["window_start"] >= probes["record_ts"])
        & (instant_micros(starts["window_start"]) < instant_micros(probes["record_ts"]) + hour),
        "left",
    )
    return matched.groupBy("source_partition", "seq", "key", "record_ts", "amount").agg(
        F.count("window_start").alias("alerts_within_hour")
    )
