"""The named jobs of the transaction analytics, as batch DataFrames.

Each function reads the landed tables under ``data_dir`` and returns the job's
result without collecting it.  The streaming forms of the same jobs are in
``ledgerline.streaming``; both are built from the same operators.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.records import mark_failed, mark_processed, stamp_new
from ledgerline.functions.risk import flag_large
from ledgerline.functions.validity import RECORD_COLUMNS, RECORD_ID, counted_records, distinct_records, is_valid, valid_records
from ledgerline.operators import activity, audit, bursts, graph, ledger, models, profiles, reports, reversals, rolling, rules, sketches
from ledgerline.operators.ordered import DEFAULT_BLOCK_ROWS, running_position
from ledgerline.plans.dataflow import run_dataflow, topic_records
from ledgerline.session import checkpoint_dir
from ledgerline.sources import wire
from ledgerline.sources.sinks import JSON_OPTIONS, publish_once, read_version, write_version
from ledgerline.sources.tables import read_table, table_path, topic_path
from ledgerline.streaming.feed import feed_outcomes, start_raw_feed

# Fixed lookups of the audit finders.
LOOKUP_CUSTOMER = "C000000001"
LOOKUP_START = "2026-02-10 00:00:00"
LOOKUP_END = "2026-02-12 23:59:59"
LOOKUP_STATUS = "FAILED"
ACCOUNT_PAIR = ("source_account_id", "destination_account_id")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_events")


def _valid(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid records with the envelope, the core fields and ``extra`` columns."""
    return valid_records(_events(spark, data_dir), RECORD_COLUMNS + list(extra))


def _fields(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Only ``columns`` of the valid records, for reports that need few: the rest is not shuffled."""
    return valid_records(_events(spark, data_dir), list(dict.fromkeys([*RECORD_ID, *columns])))


# ---------------------------------------------------------------- risk


def risk_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record scored with the rules in force at its record time."""
    valid = _valid(spark, data_dir, "high_risk", "needs_approval")
    attached = rules.attach_rules_asof(flag_large(valid), read_table(spark, data_dir, "rule_changes"))
    return rules.score(attached).drop("has_rule", *rules.RULE_FIELDS)


def risk_scores_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history rescored with today's rule table."""
    valid = _valid(spark, data_dir, "high_risk", "needs_approval")
    attached = rules.attach_current_rules(flag_large(valid), read_table(spark, data_dir, "rule_changes"))
    return rules.score(attached).select(
        "source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts", "high_risk", "risk_score"
    )


def risk_score_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, customer, type and risk score of every scored record, as a notice feed."""
    return risk_evaluation(spark, data_dir).select(
        "source_partition", "seq", "transaction_id", "customer_id", "type", "risk_score"
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: records whose score under today's rules differs from the score they got on arrival."""
    changes = read_table(spark, data_dir, "rule_changes")
    valid = _fields(spark, data_dir, "type", "amount", "ts", "record_ts", "high_risk", "needs_approval")
    asof = rules.score(rules.attach_rules_asof(flag_large(valid), changes)).withColumnRenamed("risk_score", "asof")
    current = rules.attach_current_rules(asof.drop("has_rule", *rules.RULE_FIELDS), changes)
    both = rules.score(current).withColumnRenamed("risk_score", "cur")
    return both.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("asof") != F.col("cur"), 1)).alias("changed_count"),
        F.sum("asof").alias("asof_score_sum"),
        F.sum("cur").alias("current_score_sum"),
    )


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload customer: volume, large, high-risk and night counts, mean and top risk score."""
    return reports.customer_risk_profile(risk_evaluation(spark, data_dir))


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload day and type: volume, large transactions and risk-score level."""
    return reports.daily_risk_summary(risk_evaluation(spark, data_dir))


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores per type in buckets of ten points (100 counts in the 90 bucket)."""
    return reports.risk_score_histogram(risk_evaluation(spark, data_dir))


def rule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, valid records that arrived while no rule of their type was in force."""
    return rules.coverage_gaps(_fields(spark, data_dir, "type", "record_ts"), read_table(spark, data_dir, "rule_changes"))


def rule_in_force_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule in force for every transaction type at the start of every hour, for joins on dashboards."""
    return rules.hourly_rules(_events(spark, data_dir), read_table(spark, data_dir, "rule_changes"))


def risk_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rule per transaction type, reduced from the rule changelog."""
    return rules.latest_rules(read_table(spark, data_dir, "rule_changes"))


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule change with the span it was in force, deletions included."""
    return rules.rule_versions(read_table(spark, data_dir, "rule_changes"))


# ---------------------------------------------------------------- large and flagged


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large valid records (amount at least 1,000,000), flagged high-risk and needing approval."""
    return reports.large_transactions(_valid(spark, data_dir))


def large_transaction_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, customer and amount of each large record, as a notice feed."""
    return large_transactions(spark, data_dir).select("source_partition", "seq", "transaction_id", "customer_id", "amount")


def verification_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records that need extra verification: arrived high-risk, or large."""
    return reports.verification_queue(_valid(spark, data_dir, "high_risk"))


# ---------------------------------------------------------------- activity


def burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every burst of five or more normal records within five minutes, and whether a fixed alert window caught it."""
    counted = counted_records(_events(spark, data_dir), ["key", *RECORD_ID, "record_ts", "amount"])
    return bursts.mark_alerted(bursts.find_bursts(counted), velocity_alerts(spark, data_dir))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for keys with five or more normal records in a 5-minute window, late rows dropped."""
    counts = activity.velocity_window_counts(_events(spark, data_dir))
    return activity.velocity_alerts(counts).select(
        "key", "window_start", "window_end", "txn_count", "message", "severity"
    )


def alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer key, window, message and severity of each velocity alert, as a notice feed."""
    return velocity_alerts(spark, data_dir).select("key", "window_start", "window_end", "message", "severity")


def velocity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal records per key and 5-minute window, late rows dropped."""
    return activity.velocity_window_counts(_events(spark, data_dir))


def velocity_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per record that brings its key's 5-minute window to five or more."""
    kept = activity.with_lateness(counted_records(_events(spark, data_dir))).filter(~F.col("late_5min"))
    return activity.velocity_alert_updates(kept)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and record-time hour: total, count, max and min of normal amounts, rows up to 23 h late kept."""
    return activity.hourly_window_stats(_events(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted records the 5-minute or hourly window drops as late, with the stream time that did it."""
    return activity.late_records(_events(spark, data_dir))


def customer_balance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: net of normal deposits minus withdrawals, and the last ten normal records."""
    return activity.balance_state(_events(spark, data_dir))


def net_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's net balance of normal deposits minus withdrawals after every counted record."""
    return activity.net_balance_history(counted_records(_events(spark, data_dir)))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload customer: every valid record in arrival order, as one timeline row."""
    return activity.customer_timeline(_valid(spark, data_dir))


def timeline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of timeline entries and the last update as text."""
    return _fields(spark, data_dir, "customer_id", "record_ts").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.date_format(F.max("record_ts"), "yyyy-MM-dd HH:mm:ss"), F.lit("N/A")).alias("last_updated_text"),
    )


def timeline_entries(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The customer timeline as one row per entry with its 1-based position."""
    valid = _fields(spark, data_dir, *activity.TIMELINE_FIELDS)
    return running_position(valid, ["customer_id"], ["seq", "source_partition"], block_rows=block_rows).select(
        "customer_id", "position", "transaction_id", "amount", "type", "ts", "status"
    )


def customer_timeline_capped(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The customer timeline in rows of at most ``size`` entries."""
    return activity.timeline_parts(timeline_entries(spark, data_dir), size)


def processed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of valid records processed."""
    records = valid_records(_events(spark, data_dir), ["source_partition", "seq"])
    return records.agg(F.count(F.lit(1)).alias("processed_count"))


def alert_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: how many velocity windows alerted, the largest count, first and last window."""
    return reports.alert_customer_summary(velocity_alerts(spark, data_dir))


def alert_after_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each large record: velocity alert windows of its key starting within the next hour."""
    return activity.alerts_after_large(_valid(spark, data_dir), velocity_alerts(spark, data_dir))


def rolling_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid record: its customer's count and total over the preceding 24 hours of record time."""
    return rolling.rolling_totals(_fields(spark, data_dir, "customer_id", "record_ts", "amount")).select(
        "source_partition", "seq", "customer_id", "record_ts", "count_24h", "amount_24h"
    )


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than three standard deviations above the mean of the customer's earlier amounts."""
    return rolling.amount_anomalies(_fields(spark, data_dir, "customer_id", "amount"))


# ---------------------------------------------------------------- reports


def top_spenders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload day: the ten customers with the most payments, transfers and withdrawals."""
    return reports.top_spenders_daily(_fields(spark, data_dir, "customer_id", "type", "amount", "ts"))


def category_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and amount per spending category (trimmed, upper-cased)."""
    return reports.category_spend_monthly(_fields(spark, data_dir, "category", "amount", "ts"))


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per currency and type, amounts summed as given."""
    return reports.currency_totals(_fields(spark, data_dir, "currency", "type", "amount"))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and time range of transactions per (source account, destination account)."""
    return reports.transfer_flows(_fields(spark, data_dir, *ACCOUNT_PAIR, "amount", "ts"))


def hourly_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-wide volume per hour of record time and type."""
    return reports.hourly_volume_by_type(_fields(spark, data_dir, "record_ts", "type", "amount"))


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean amount and share of all records per payload hour of day."""
    return reports.peak_hour_profile(_fields(spark, data_dir, "ts", "amount"))


def night_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: share of records made at night by payload time."""
    return reports.night_activity_share(_fields(spark, data_dir, "customer_id", "ts"))


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: drift of payload time from record time plus the producers' 8-hour offset."""
    return reports.clock_skew_report(_fields(spark, data_dir, "record_ts", "ts"))


def send_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate of failed sends among acknowledged records."""
    return reports.send_failure_report(read_table(spark, data_dir, "send_acks"))


def unacknowledged_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the transactions topic that never got a send acknowledgement."""
    records = distinct_records(_events(spark, data_dir).select(
        "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id"
    ))
    acks = read_table(spark, data_dir, "send_acks").select("seq")
    return records.join(acks, "seq", "left_anti").select(
        "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id"
    )


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with no valid transaction in the whole log."""
    return reports.inactive_accounts(read_table(spark, data_dir, "account_snapshots"), _events(spark, data_dir).filter(is_valid()))


def missing_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who send transactions but have no account, with volume and profile flag."""
    return reports.missing_account_transactions(
        _fields(spark, data_dir, "customer_id", "amount", "ts"), read_table(spark, data_dir, "account_snapshots"),
        read_table(spark, data_dir, "customer_profiles"),
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids held by two or more records, with how many distinct payloads."""
    cols = ["source_partition", "seq", "transaction_id", "customer_id", "type", "amount", "ts"]
    records = _events(spark, data_dir).filter(F.col("transaction_id").isNotNull()).select(*cols)
    return reports.duplicate_deliveries(distinct_records(records))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered record of every transaction id; records without an id all kept."""
    return reports.first_delivery(_valid(spark, data_dir))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per payload day (HyperLogLog++)."""
    return sketches.approx_daily_active(_events(spark, data_dir).filter(is_valid()))


def amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of amounts per type."""
    return sketches.amount_quantiles(_fields(spark, data_dir, "type", "amount"))


def frequent_customers_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty busiest record keys with their counts."""
    return sketches.frequent_keys(_fields(spark, data_dir, "key"))


# ---------------------------------------------------------------- customers


def customer_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of all customer ids that appear in the transactions topic."""
    return profiles.customers_by_ids(read_table(spark, data_dir, "customer_profiles"), _events(spark, data_dir))


def customer_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after applying the profile change feed."""
    return profiles.merge_profile_changes(
        read_table(spark, data_dir, "customer_profiles"), read_table(spark, data_dir, "profile_changes")
    )


def shared_contact_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails and phones held by two or more customers."""
    return profiles.shared_contacts(read_table(spark, data_dir, "customer_profiles"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profile: contact, opening balance, transaction volume and alert windows."""
    return profiles.customer_overview(
        read_table(spark, data_dir, "customer_profiles"), read_table(spark, data_dir, "account_snapshots"),
        _fields(spark, data_dir, "customer_id", "amount", "ts"), velocity_alerts(spark, data_dir),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by transaction behaviour into k-means segments."""
    return models.customer_segments(_fields(spark, data_dir, "customer_id", "type", "amount", "ts"), read_table(spark, data_dir, "customer_profiles"))


# ---------------------------------------------------------------- ledger


def _postings(spark: SparkSession, data_dir: str, carry: list[str] | None = None, txns: DataFrame | None = None) -> DataFrame:
    if txns is None:
        extra = [c for c in (carry or []) if c not in RECORD_COLUMNS]
        txns = _valid(spark, data_dir, *extra)
    busy = ledger.busy_customers(_events(spark, data_dir))
    return ledger.post_ledger(txns, read_table(spark, data_dir, "account_snapshots"), carry, busy=busy)


def account_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record posted to its customer's account in arrival order, with its outcome."""
    return ledger.posting_outcomes(_postings(spark, data_dir))


def account_snapshot_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table after all postings: closing balance and version per account."""
    return ledger.closing_accounts(_postings(spark, data_dir), read_table(spark, data_dir, "account_snapshots"))


def double_posting_reversal(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reverses every accepted posting of a transaction after its first, and corrects the balances.

    Publishes the reversals to the topic ``transaction-logs`` under ``root`` (used as in ``analytics_dataflow``), each
    once however often this runs, and stores the corrected accounts as a new version.  Returns what was published.
    """
    root = root or _run_folder(spark)
    postings = read_version(spark, f"{root}/postings", write_version(_postings(spark, data_dir), f"{root}/postings"))
    closing = ledger.closing_accounts(postings, read_table(spark, data_dir, "account_snapshots"))
    found = reversals.reverse_repeats(postings, closing)
    publish_once(found, f"{root}/transaction-logs", RECORD_ID)
    stored = spark.read.parquet(f"{root}/transaction-logs").select(F.from_json("value", found.schema, JSON_OPTIONS).alias("v")).select("v.*")
    write_version(reversals.corrected_accounts(closing, stored), f"{root}/accounts")
    return stored


def contact_change_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a customer's email or phone, with the money that left the account the day before and after."""
    changes = profiles.contact_changes(read_table(spark, data_dir, "customer_profiles"), read_table(spark, data_dir, "profile_changes"))
    return profiles.debits_around(changes, _postings(spark, data_dir).filter(F.col("accepted") & (F.col("type") != "DEPOSIT"))).select(
        "change_id", "customer_id", "changed_at", "email_changed", "phone_changed",
        "debits_before", "amount_before", "debits_after", "amount_after", "large_after",
    )


def open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An account at version 0 for every customer that has none."""
    return ledger.open_accounts(read_table(spark, data_dir, "customer_profiles"), read_table(spark, data_dir, "account_snapshots"))


def posting_outcome_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger outcomes per type: accepted, refused for funds, refused for no account."""
    return reports.posting_outcome_by_type(_postings(spark, data_dir))


def refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: refused postings by reason, with amount and time range."""
    return reports.refusal_report(_postings(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: closing equals opening plus credits minus debits, versions agree."""
    return ledger.reconcile(_postings(spark, data_dir), read_table(spark, data_dir, "account_snapshots"))


def daily_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and payload day: balance before and after, credits, debits, counts."""
    return ledger.daily_statements(_postings(spark, data_dir))


def daily_balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and payload day of the span: end-of-day balance, carried forward over quiet days."""
    statements = ledger.daily_statements(_postings(spark, data_dir))
    return ledger.daily_balance_series(statements, read_table(spark, data_dir, "account_snapshots"))


def ledger_dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balances when each transaction id is posted only once."""
    firsts = reports.first_delivery(_valid(spark, data_dir))
    totals = ledger.account_totals(_postings(spark, data_dir, txns=firsts))
    return totals.select("customer_id", "closing_balance", "closing_version", "accepted_count", "refused_count")


def balance_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: ledger change against the streaming net balance, and the gap."""
    accounts = read_table(spark, data_dir, "account_snapshots")
    postings = _postings(spark, data_dir)
    touched = postings.filter(F.col("balance_after").isNotNull()).groupBy("customer_id").agg(
        F.max_by("balance_after", "version").alias("closing_balance")
    )
    net = activity.net_balance(counted_records(_events(spark, data_dir))).select(
        F.col("key").alias("customer_id"), F.col("balance").alias("net_balance")
    )
    zero = F.lit(0).cast("decimal(25,2)")
    return (
        touched.join(accounts.select("customer_id", F.col("balance").alias("opening_balance")), "customer_id")
        .join(net, "customer_id", "left")
        .select(
            "customer_id", "opening_balance", "closing_balance",
            (F.col("closing_balance") - F.col("opening_balance")).cast("decimal(25,2)").alias("ledger_change"),
            F.coalesce("net_balance", zero).cast("decimal(25,2)").alias("net_balance"),
        )
        .withColumn("gap", (F.col("ledger_change") - F.col("net_balance")).cast("decimal(25,2)"))
    )


def refusal_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: probability that the next debit is refused for lack of funds."""
    checkpoint_dir(spark)
    postings = _postings(spark, data_dir).checkpoint()  # the model reads them several times
    return models.refusal_propensity(postings, read_table(spark, data_dir, "account_snapshots"))


def _marked(spark: SparkSession, data_dir: str, status: str) -> DataFrame:
    carry = ledger.POSTING_COLUMNS + ["metadata"]
    postings = _postings(spark, data_dir, carry).filter(F.col("status") == status)
    marked = mark_processed(postings) if status == "COMPLETED" else mark_failed(postings, F.col("failure_reason"))
    return marked.select(*ledger.POSTING_COLUMNS, "metadata", "last_modified_at")


def mark_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted postings re-emitted as COMPLETED with a last-modified stamp."""
    return _marked(spark, data_dir, "COMPLETED")


def mark_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused postings re-emitted as FAILED with the reason in their metadata."""
    return _marked(spark, data_dir, "FAILED")


def transaction_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each valid record with its risk score, send status, posting outcome and whether it was part of an alert.

    Stored as a new version of the table ``transaction-facts`` under ``root`` (a new folder without one).
    """
    scores = ["high_risk", "needs_approval", "risk_score"]
    posted = _postings(spark, data_dir, ledger.POSTING_COLUMNS + scores, risk_evaluation(spark, data_dir))
    sends = send_status_events(spark, data_dir).select(*RECORD_ID, F.col("status").alias("send_status")).distinct()
    kept = activity.with_lateness(counted_records(_events(spark, data_dir), ["key", *RECORD_ID, "record_ts"])).filter(~F.col("late_5min"))
    alerted = activity.records_in_alerts(kept).withColumn("_alerted", F.lit(True))
    facts = posted.join(sends, RECORD_ID, "left").join(alerted, RECORD_ID, "left").select(
        *RECORD_ID, "key", "record_ts", "transaction_id", "customer_id", "type", "amount", "ts", *scores, "send_status",
        F.col("status").alias("posting_status"), "failure_reason", "balance_after", F.coalesce("_alerted", F.lit(False)).alias("in_alert"),
    )
    table = f"{root or _run_folder(spark)}/transaction-facts"
    return read_version(spark, table, write_version(facts, table))


# ---------------------------------------------------------------- audit


def send_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One SENT or FAILED event per acknowledged record."""
    return audit.send_status_events(_events(spark, data_dir), read_table(spark, data_dir, "send_acks"))


def audit_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for every send event and posting outcome."""
    events = audit.lifecycle_events(send_status_events(spark, data_dir), _postings(spark, data_dir))
    return audit.to_audit_rows(events)


def lifecycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records counted by their (send status, posting status) combination."""
    records = distinct_records(_events(spark, data_dir).select("source_partition", "seq"))
    sends = send_status_events(spark, data_dir).select("source_partition", "seq", F.col("status").alias("send_status"))
    posts = _postings(spark, data_dir).select("source_partition", "seq", F.col("status").alias("posting_status"))
    return (
        records.join(sends, ["source_partition", "seq"], "left")
        .join(posts, ["source_partition", "seq"], "left")
        .groupBy("send_status", "posting_status")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def logs_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of one customer."""
    return audit.logs_by_customer(read_table(spark, data_dir, "audit_history"), LOOKUP_CUSTOMER)


def logs_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows with transaction time in a range, both ends inclusive."""
    return audit.logs_between(read_table(spark, data_dir, "audit_history"), LOOKUP_START, LOOKUP_END)


def logs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events with one status (not each transaction's latest status)."""
    return audit.logs_by_status(read_table(spark, data_dir, "audit_history"), LOOKUP_STATUS)


def audit_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of transaction time and status: events, distinct transactions, amount."""
    return audit.daily_counts(read_table(spark, data_dir, "audit_history"))


def stuck_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions sent but never given a posting outcome in the audit log."""
    return audit.stuck_transactions(read_table(spark, data_dir, "audit_history"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random sample of about one percent of audit rows per status."""
    return audit.sample_by_status(read_table(spark, data_dir, "audit_history"))


# ---------------------------------------------------------------- wire


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON records decoded into typed transactions."""
    return wire.decode_records(read_table(spark, data_dir, "txn_wire"))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON records that do not decode, with the first reason."""
    return wire.quarantine_malformed(read_table(spark, data_dir, "txn_wire"))


def quarantine_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repairs quarantined records whose fault is only one of form and sends them back; returns each one's outcome.

    Repaired records are published to the topic ``transactions`` under ``root`` (used as in ``analytics_dataflow``), each
    once however often this runs.  The others make up a new version of the table ``quarantine``, their value unchanged.
    """
    root = root or _run_folder(spark)
    checked = wire.parse_wire(malformed_records(spark, data_dir).drop("reason"), repair=True)
    checked = read_version(spark, f"{root}/replay", write_version(checked, f"{root}/replay"))
    decodes = F.col("reason").isNull()
    fields = ["transaction_id", "customer_id", "type", "amount", "ts", "status"]
    publish_once(checked.filter(decodes).select(*RECORD_ID, *fields), f"{root}/transactions", RECORD_ID)
    write_version(checked.filter(~decodes).select("key", *RECORD_ID, "record_ts", "value", "reason"), f"{root}/quarantine")
    return checked.select(
        *RECORD_ID, F.when(decodes, "REPLAYED").otherwise("QUARANTINED").alias("outcome"), "reason",
        *[F.when(decodes, F.col(c)).alias(c) for c in fields],
    )


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown top-level JSON properties, how often they appear and where."""
    return wire.unknown_properties(read_table(spark, data_dir, "txn_wire"))


def raw_feed_to_accounts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every record of the raw feed with its outcome: quarantined, or scored and posted to its account.

    Reads the feed as a stream to its end and writes all of its outputs under ``root`` (used as in
    ``analytics_dataflow``; records that landed since a run are added to it).
    """
    root = root or _run_folder(spark)
    query = start_raw_feed(
        spark, topic_path(data_dir, "txn_wire"), table_path(data_dir, "rule_changes"), read_table(spark, data_dir, "account_snapshots"),
        root, f"{root}/checkpoint", trigger={"availableNow": True},
    )
    query.awaitTermination()
    return feed_outcomes(spark, root).select(
        *RECORD_ID, "outcome", "reason", "transaction_id", "customer_id", "type", "amount", "risk_score", "balance_after", "version"
    )


def stamp_new_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incoming records, with an id, a time and status PENDING where they lack them, published to the transactions topic.

    Returns what the topic under ``root`` holds (used as in ``analytics_dataflow``).  A record that it holds
    already is not published again.
    """
    topic = f"{root or _run_folder(spark)}/transactions"
    records = distinct_records(_events(spark, data_dir).select(*RECORD_ID, "transaction_id", "customer_id", "type", "amount", "ts", "status"))
    publish_once(stamp_new(records), topic, RECORD_ID)
    return spark.read.parquet(topic).select("key", F.from_json("value", records.schema, JSON_OPTIONS).alias("v")).select("key", "v.*")


# ---------------------------------------------------------------- graph


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into connected components of the transfer graph."""
    return graph.connected_components(graph.transfer_edges(_events(spark, data_dir).filter(is_valid())))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over the transfer graph."""
    return graph.pagerank(graph.transfer_edges(_fields(spark, data_dir, *ACCOUNT_PAIR)))


def large_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that the money of large transfers may have reached, with the first time and transfer."""
    return graph.money_trail(_fields(spark, data_dir, *ACCOUNT_PAIR, "record_ts", "amount"))


# ---------------------------------------------------------------- the whole dataflow


def _run_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark)}/dataflow-{uuid4().hex}"


def analytics_dataflow(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes every analytics output from one read of the transactions topic; returns each one's number of rows.

    Give a stopped run's ``root`` again to continue it.  Without one, the outputs go to
    a new folder in the shared checkpoint folder.
    """
    root = root or _run_folder(spark)
    return run_dataflow(_events(spark, data_dir), read_table(spark, data_dir, "rule_changes"), root)


def analytics_topic_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the dataflow's outputs as keyed JSON and returns the records of every topic.

    ``root`` is used as in ``analytics_dataflow``.
    """
    return topic_records(_events(spark, data_dir), read_table(spark, data_dir, "rule_changes"), root or _run_folder(spark))
