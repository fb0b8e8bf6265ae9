"""Reversal of postings that a redelivered transaction caused a second time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.validity import RECORD_ID
from ledgerline.operators.ordered import running_sum_along
from ledgerline.schemas import MONEY, MONEY_SUM

# Records that agree in all of these are one transaction; an id alone can be shared by different ones.
SAME_TRANSACTION = ["transaction_id", "customer_id", "type", "amount", "ts"]


def reverse_repeats(postings: DataFrame, closing: DataFrame) -> DataFrame:
    """One reversal for every accepted posting of a transaction after its first.

    They follow all postings, in offset order per customer, and apply even if the balance falls below 0.
    """
    posted = postings.filter(F.col("accepted") & F.col("transaction_id").isNotNull()).select(*RECORD_ID, *SAME_TRANSACTION)
    first = posted.groupBy(*SAME_TRANSACTION).agg(
        F.min(F.struct("seq", "source_partition")).alias("first"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1")
    repeats = posted.join(first, SAME_TRANSACTION).filter(F.struct("seq", "source_partition") != F.col("first")).select(
        *RECORD_ID, F.col("first.source_partition").alias("original_source_partition"), F.col("first.seq").alias("original_seq"),
        "transaction_id", "customer_id", "type", "amount", F.lit("REVERSED").alias("status"),
        F.when(F.col("type") == "DEPOSIT", -F.col("amount")).otherwise(F.col("amount")).cast(MONEY).alias("balance_change"),
    )
    summed = running_sum_along(repeats, ["customer_id"], ["seq", "source_partition"], F.col("balance_change"), "changed")
    return summed.join(closing.select("customer_id", "balance"), "customer_id").select(
        *repeats.columns, (F.col("balance") + F.col("changed")).cast(MONEY_SUM).alias("balance_after")
    )


def corrected_accounts(closing: DataFrame, reversals: DataFrame) -> DataFrame:
    """The account table with every reversal applied."""
    changes = reversals.groupBy("customer_id").agg(F.sum("balance_change").alias("change"))
    balance = (F.col("balance") + F.coalesce("change", F.lit(0))).cast(MONEY_SUM)
    return closing.join(changes, "customer_id", "left").withColumn("balance", balance).drop("change")
