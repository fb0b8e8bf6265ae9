"""Reports over valid transactions: volumes, spend, risk levels and data quality.

Every function takes already-validated rows (``functions.validity.valid_records``)
unless its doc says otherwise, and is a single aggregation that Spark plans
with a partial (map-side) aggregate before the shuffle, so hot keys are merged
before they travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import instant_micros, is_night, utc_date, utc_hour_start, wall_micros
from ledgerline.functions.validity import is_large
from ledgerline.schemas import MONEY, MONEY_SUM

SPEND_TYPES = ("PAYMENT", "TRANSFER", "WITHDRAWAL")


def _total(col: str = "amount") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1))


def split_by_amount(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(large, normal): two complementary filters on the amount threshold."""
    return valid.filter(is_large()), valid.filter(~is_large())


def large_transactions(valid: DataFrame) -> DataFrame:
    """Large rows, flagged high-risk and needing approval, fields as read."""
    return valid.filter(is_large()).select(
        "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id", "type", "amount",
        "ts", "status", F.lit(True).alias("high_risk"), F.lit(True).alias("needs_approval"),
    )


def verification_queue(valid: DataFrame) -> DataFrame:
    """Rows needing extra verification: arrived high-risk, or large."""
    arrived = F.coalesce(F.col("high_risk"), F.lit(False))
    return valid.filter(arrived | is_large()).select(
        "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id", "type", "amount",
        "ts", "status", is_large().alias("is_large"), arrived.alias("arrived_high_risk"),
    )


def top_spenders_daily(valid: DataFrame, top: int = 10) -> DataFrame:
    """Per payload day, the ``top`` customers by payments, transfers and withdrawals."""
    spend = (
        valid.filter(F.col("type").isin(*SPEND_TYPES))
        .groupBy(F.to_date("ts").alias("day"), "customer_id")
        .agg(_total().alias("spend"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("spend"), F.asc("customer_id"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("day", "rank", "customer_id", "spend")
    )


def category_spend_monthly(valid: DataFrame) -> DataFrame:
    return valid.groupBy(
        F.trunc(F.to_date("ts"), "month").alias("month"),
        F.upper(F.trim("category")).alias("category_norm"),
    ).agg(F.count(F.lit(1)).alias("txn_count"), _total().alias("total_amount"))


def currency_totals(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.upper(F.trim("currency")).alias("currency_norm"), "type").agg(
        F.count(F.lit(1)).alias("txn_count"), _total().alias("total_amount"), _count_if(is_large()).alias("large_count")
    )


def transfer_flows(valid: DataFrame) -> DataFrame:
    return (
        valid.filter(F.col("source_account_id").isNotNull() & F.col("destination_account_id").isNotNull())
        .groupBy("source_account_id", "destination_account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _total().alias("total_amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def hourly_volume_by_type(valid: DataFrame) -> DataFrame:
    return valid.groupBy(utc_hour_start("record_ts").alias("hour_start"), "type").agg(
        F.count(F.lit(1)).alias("txn_count"), _total().alias("total_amount"), _count_if(is_large()).alias("large_count")
    )


def peak_hour_profile(valid: DataFrame) -> DataFrame:
    """Count, mean amount and share of all rows per payload hour of day."""
    per_hour = valid.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.avg(F.col("amount").cast("double")).alias("avg_amount")
    )
    total = per_hour.agg(F.sum("txn_count")).scalar()
    return per_hour.withColumn("share", F.col("txn_count") / total)


def night_activity_share(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), _count_if(is_night()).alias("night_count"))
        .withColumn("night_share", F.col("night_count") / F.col("txn_count"))
    )


def clock_skew_report(valid: DataFrame) -> DataFrame:
    """Per UTC day of record time: how far payload time is from record time + 8 h."""
    offset = 8 * 3_600 * 1_000_000
    skew = F.floor((wall_micros("ts") - (instant_micros("record_ts") + F.lit(offset))) / F.lit(1_000_000))
    rows = valid.select(utc_date("record_ts").alias("day"), skew.cast("long").alias("skew"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("skew").cast("double")).alias("mean_skew"),
        F.max(F.abs("skew")).cast("long").alias("max_abs_skew"),
        _count_if(F.abs("skew") > 60).alias("skewed_count"),
    )


def send_failure_report(acks: DataFrame) -> DataFrame:
    distinct = acks.dropDuplicates(["seq"])
    return (
        distinct.groupBy(utc_date("acked_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("acked"), _count_if(~F.col("delivered")).alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("acked"))
    )


def inactive_accounts(accounts: DataFrame, valid: DataFrame) -> DataFrame:
    active = valid.select("customer_id").distinct()
    return accounts.join(active, "customer_id", "left_anti").select(
        "customer_id", "name", "balance", "version", "last_transaction_time"
    )


def missing_account_transactions(valid: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _total().alias("total_amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    missing = per_customer.join(accounts.select("customer_id"), "customer_id", "left_anti")
    profiles = customers.select("customer_id", F.lit(True).alias("_p"))
    return missing.join(profiles, "customer_id", "left").select(
        "customer_id", "txn_count", "total_amount",
        F.coalesce(F.col("_p"), F.lit(False)).alias("has_profile"), "first_ts", "last_ts",
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Transaction ids held by two or more distinct records (valid or not)."""
    payload = F.struct("customer_id", "type", "amount", "ts")
    return (
        records.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.to_json(payload)).alias("distinct_payloads"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(F.col("copies") >= 2)
    )


def first_delivery(valid: DataFrame) -> DataFrame:
    """The first record (least ``(seq, source_partition)``) of each transaction id;
    records without an id are all kept."""
    cols = ["key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id", "type", "amount", "ts", "status"]
    with_id = (
        valid.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by(F.struct(*cols), F.struct("seq", "source_partition")).alias("_r"))
        .select("_r.*")
    )
    without_id = valid.filter(F.col("transaction_id").isNull()).select(*cols)
    return with_id.unionByName(without_id)


def customer_risk_profile(scored: DataFrame) -> DataFrame:
    return scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _count_if(is_large()).alias("large_count"),
        _count_if(F.col("high_risk")).alias("high_risk_count"),
        _count_if(is_night()).alias("night_count"),
        _total().alias("total_amount"),
        F.avg("risk_score").alias("avg_score"),
        F.max("risk_score").alias("max_score"),
    )


def daily_risk_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.to_date("ts").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _count_if(is_large()).alias("large_count"),
        _total().alias("total_amount"),
        F.avg("risk_score").alias("avg_score"),
        F.max("risk_score").alias("max_score"),
    )


def risk_score_histogram(scored: DataFrame) -> DataFrame:
    bucket = F.least(F.lit(90), (F.floor(F.col("risk_score") / F.lit(10.0)) * F.lit(10)).cast("int"))
    return scored.groupBy("type", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("txn_count"))


def posting_outcome_by_type(postings: DataFrame) -> DataFrame:
    return postings.groupBy("type").agg(
        _count_if(F.col("status") == "COMPLETED").alias("accepted"),
        _count_if(F.col("failure_reason") == "insufficient balance").alias("refused_insufficient"),
        _count_if(F.col("failure_reason") == "no account").alias("refused_no_account"),
        F.coalesce(F.sum(F.when(F.col("status") == "COMPLETED", F.col("amount"))), F.lit(0).cast(MONEY))
        .cast(MONEY_SUM)
        .alias("accepted_amount"),
    )


def refusal_report(postings: DataFrame) -> DataFrame:
    refused = postings.filter(F.col("status") == "FAILED")
    return refused.groupBy("customer_id").agg(
        _count_if(F.col("failure_reason") == "insufficient balance").alias("insufficient_count"),
        _count_if(F.col("failure_reason") == "no account").alias("no_account_count"),
        _total().alias("refused_amount"),
        F.min("ts").alias("first_refusal_ts"),
        F.max("ts").alias("last_refusal_ts"),
    )


def alert_customer_summary(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("key").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.max("txn_count").alias("max_count"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
    )
