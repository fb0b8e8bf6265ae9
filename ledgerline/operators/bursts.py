"""Bursts of transactions: many within five minutes, wherever those begin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import MICROS_PER_HOUR, instant_micros
from ledgerline.operators.activity import VELOCITY_THRESHOLD, VELOCITY_WINDOW_MICROS
from ledgerline.schemas import MONEY_SUM


def _number(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def find_bursts(counted: DataFrame, size: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Each key's groups of ``size`` or more records within less than five minutes; groups that share records are one burst.

    Every hour of a key is searched by itself, together with the five minutes on either
    side of it, so a busy key is spread over many tasks.  The parts of a burst
    are then put together from one row per part.
    """
    near = VELOCITY_WINDOW_MICROS
    rows = counted.select("key", "source_partition", "seq", "record_ts", "amount", instant_micros("record_ts").alias("at"))
    hours = F.array_distinct(F.array(*[_number(F.col("at") + F.lit(shift), MICROS_PER_HOUR) for shift in (0, near, -near)]))
    rows = rows.withColumn("hour", F.explode(hours))

    order = Window.partitionBy("key", "hour").orderBy("record_ts", "seq", "source_partition")
    opens = F.lead("at", size - 1).over(order) - F.col("at") < F.lit(near)
    rows = rows.withColumn("opens", F.coalesce(opens, F.lit(False)))
    rows = rows.withColumn("goes_on", F.coalesce(F.max("opens").over(order.rowsBetween(1 - size, -1)), F.lit(False)))
    rows = rows.withColumn("begins", (F.col("opens") & ~F.col("goes_on")).cast("int"))
    rows = rows.withColumn("part", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("hour") == _number(F.col("at"), MICROS_PER_HOUR)
    parts = rows.filter(own & (F.col("opens") | F.col("goes_on"))).groupBy("key", "hour", "part").agg(
        F.min("record_ts").alias("first"), F.max("record_ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"), F.max("begins").alias("begins"),
    )
    burst = F.sum("begins").over(Window.partitionBy("key").orderBy("hour", "part"))
    return parts.withColumn("burst", burst).groupBy("key", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("txn_count"),
        F.sum("total").cast(MONEY_SUM).alias("total_amount"),
    ).drop("burst")


def mark_alerted(bursts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Adds ``alerted``: whether one of the fixed five-minute windows that a burst touches raised an alert."""
    ends = [_number(instant_micros(c), VELOCITY_WINDOW_MICROS) for c in ("burst_start", "burst_end")]
    touched = bursts.withColumn("window", F.explode(F.sequence(*ends)))
    raised = alerts.select("key", _number(instant_micros("window_start"), VELOCITY_WINDOW_MICROS).alias("window"), F.lit(True).alias("raised"))
    return touched.join(raised, ["key", "window"], "left").groupBy(*bursts.columns).agg(
        F.coalesce(F.max("raised"), F.lit(False)).alias("alerted")
    )
