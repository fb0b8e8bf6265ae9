"""Per-customer running statistics that stay parallel for hot customers.

``rolling_totals``: for each record, the count and sum of the same customer's
records in the trailing window ``(t - span, t]`` of record time, as a blocked
running sum (``operators.ordered``), so a hot customer is spread over many time
blocks instead of one task.

``prior_moments``: count, mean and sample standard deviation of each record's
earlier amounts (same customer, earlier in arrival order), by the same blocking
over offsets, shifted sums across blocks and Chan's merge inside a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import MICROS_PER_DAY, instant_micros
from ledgerline.operators.ordered import DEFAULT_BLOCK_ROWS, running_sums_along, with_blocks
from ledgerline.schemas import MONEY, MONEY_SUM


def rolling_totals(
    valid: DataFrame,
    span_micros: int = MICROS_PER_DAY,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per valid record: ``count_24h`` and ``amount_24h`` over ``(t - span, t]``,
    records at the same time included whatever their offset.

    A record adds its amount at its time and takes it away ``span`` later, so
    the totals at any time are one running sum of these steps, computed in
    adaptive time blocks.  The step that adds a record carries its offset, so the
    totals arrive at their record without a join.
    """
    known = valid.filter(F.col("customer_id").isNotNull() & F.col("record_ts").isNotNull())
    leaves = F.col("leaves")
    steps = known.withColumn("leaves", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "customer_id", "leaves",
        *[F.when(~leaves, F.col(c)).alias(c) for c in ("source_partition", "seq")],
        (instant_micros("record_ts") + F.when(leaves, F.lit(span_micros)).otherwise(F.lit(0))).alias("t"),
        F.when(leaves, -F.col("amount")).otherwise(F.col("amount")).alias("step"),
    )
    sums = {"total_n": F.when(leaves, -1).otherwise(1), "total_amt": F.col("step")}
    totals = running_sums_along(steps, ["customer_id"], ["t"], sums, block_rows, with_ties=True)
    return totals.filter(~leaves).select(
        "source_partition", "seq", "customer_id", F.timestamp_micros("t").alias("record_ts"),
        F.col("total_n").cast("long").alias("count_24h"),
        F.col("total_amt").cast(MONEY_SUM).alias("amount_24h"),
    )


def prior_moments(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per valid record: ``prior_count``, ``prior_mean`` and ``prior_stddev`` (sample)
    of the customer's earlier amounts in ``(seq, source_partition)`` order.

    1. Per (customer, block of offsets): count, mean and M2 (Spark's stable moments).
    2. Over the small block table, sums of earlier blocks shifted by the
       customer's first-block mean, which keeps the sums of squares free of
       cancellation: ``S1 = n (mean - K)``, ``S2 = M2 + n (mean - K)^2``.
    3. Inside each block, running moments of the earlier rows, merged with the
       carried moments by Chan's formula.
    """
    rows = with_blocks(
        valid.select("customer_id", "source_partition", "seq", "amount", F.col("amount").cast("double").alias("x")),
        "seq", ["customer_id"], block_rows,
    )
    per_block = rows.groupBy("customer_id", "block").agg(
        F.count(F.lit(1)).alias("_bn"),
        F.avg("x").alias("_bmean"),
        (F.var_pop("x") * F.count(F.lit(1))).alias("_bm2"),
    )
    by_block = Window.partitionBy("customer_id").orderBy("block")
    earlier_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
    shifted = per_block.withColumn("_k", F.first("_bmean").over(by_block)).withColumns({
        "_s1": F.col("_bn") * (F.col("_bmean") - F.col("_k")),
        "_s2": F.col("_bm2") + F.col("_bn") * (F.col("_bmean") - F.col("_k")) * (F.col("_bmean") - F.col("_k")),
    })
    carry = shifted.select(
        "customer_id", "block",
        F.coalesce(F.sum("_bn").over(earlier_blocks), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_s1").over(earlier_blocks), F.lit(0.0)).alias("_p1"),
        F.coalesce(F.sum("_s2").over(earlier_blocks), F.lit(0.0)).alias("_p2"),
        "_k",
    ).select(
        "customer_id", "block", "_pn",
        F.when(F.col("_pn") > 0, F.col("_k") + F.col("_p1") / F.col("_pn")).otherwise(F.lit(0.0)).alias("_pmean"),
        F.when(F.col("_pn") > 0, F.col("_p2") - F.col("_p1") * F.col("_p1") / F.col("_pn")).otherwise(F.lit(0.0)).alias("_pm2"),
    )
    earlier = (
        Window.partitionBy("customer_id", "block")
        .orderBy("seq", "source_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = rows.join(carry, ["customer_id", "block"]).withColumns({
        "_wn": F.count("x").over(earlier),
        "_wmean": F.coalesce(F.avg("x").over(earlier), F.lit(0.0)),
        "_wm2": F.coalesce(F.var_pop("x").over(earlier) * F.count("x").over(earlier), F.lit(0.0)),
    })
    total = F.col("_pn") + F.col("_wn")
    delta = F.col("_wmean") - F.col("_pmean")
    mean = F.when(total > 0, F.col("_pmean") + delta * F.col("_wn") / total)
    m2 = F.col("_pm2") + F.col("_wm2") + F.when(total > 0, delta * delta * F.col("_pn") * F.col("_wn") / total).otherwise(0.0)
    return joined.select(
        "customer_id", "source_partition", "seq", "amount",
        total.cast("long").alias("prior_count"),
        mean.alias("prior_mean"),
        F.when(total > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (total - F.lit(1)))).alias("prior_stddev"),
    )


def amount_anomalies(valid: DataFrame, min_prior: int = 10, sigmas: float = 3.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Records above their customer's prior mean by more than ``sigmas`` standard deviations."""
    m = prior_moments(valid, block_rows)
    return m.filter(
        (F.col("prior_count") >= min_prior)
        & (F.col("amount").cast("double") > F.col("prior_mean") + F.lit(sigmas) * F.col("prior_stddev"))
    ).select("customer_id", "source_partition", "seq", "amount", "prior_count", "prior_mean", "prior_stddev")


