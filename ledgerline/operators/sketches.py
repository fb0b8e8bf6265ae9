"""Approximate aggregates for the full history: distinct counts, quantiles and
heavy hitters.  All are mergeable sketches inside Spark's partial aggregation,
so they cost one pass and one small shuffle however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per payload day (HyperLogLog++)."""
    return valid.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est")
    )


def amount_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of amounts per type."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("type").agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q")).select(
        "type", "txn_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_keys(valid: DataFrame, top: int = 20, min_share: float = 0.001) -> DataFrame:
    """Up to ``top`` busiest record keys with their counts, each holding at least
    ``min_share`` of all keyed records.

    Counting per key is a partial aggregate (one counter per key per task), so
    the counts are exact at the cost of a sketch; the top is taken with a
    bounded top-k, not a global sort.
    """
    keyed = valid.filter(F.col("key").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count_est"))
    return (
        counts.filter(F.col("count_est") >= total * F.lit(min_share))
        .orderBy(F.desc("count_est"), F.asc("key"))
        .limit(top)
    )
