"""Customer table operations: lookups, the change-feed merge, shared contacts
and the one-row-per-customer overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.validity import is_large
from ledgerline.schemas import MONEY, MONEY_SUM

PROFILE_COLUMNS = ["customer_id", "name", "email", "phone", "balance", "created_at", "updated_at"]


def customers_by_ids(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Profiles whose id appears in ``ids.customer_id`` (semi-join: each profile once)."""
    return customers.join(ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct(), "customer_id", "left_semi")


def customer_by_id(customers: DataFrame, customer_id: str) -> DataFrame:
    return customers.filter(F.col("customer_id") == F.lit(customer_id))


def stamp_audit_times(df: DataFrame, now: F.Column, existing: F.Column) -> DataFrame:
    """An insert sets created and updated time; an update sets only the updated time."""
    return df.withColumns({
        "created_at": F.when(existing, F.col("created_at")).otherwise(now),
        "updated_at": now,
    })


def merge_profile_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer table after applying the change feed.

    Changes with one ``change_id`` are one change.  Per customer they apply in
    ``(changed_at, change_id)`` order and the last gives name, email, phone and
    balance.  Existing customers keep ``created_at``; a customer only in the feed
    is inserted with its first change time as ``created_at``.
    """
    order = F.struct("changed_at", "change_id")
    latest = changes.dropDuplicates(["change_id"]).groupBy("customer_id").agg(
        F.max_by(F.struct("name", "email", "phone", "balance", "changed_at"), order).alias("_last"),
        F.min("changed_at").alias("_first_at"),
    )
    merged = customers.join(latest, "customer_id", "full_outer")
    existing = F.col("created_at").isNotNull()
    changed = F.col("_last").isNotNull()
    return merged.select(
        "customer_id",
        F.when(changed, F.col("_last.name")).otherwise(F.col("name")).alias("name"),
        F.when(changed, F.col("_last.email")).otherwise(F.col("email")).alias("email"),
        F.when(changed, F.col("_last.phone")).otherwise(F.col("phone")).alias("phone"),
        F.when(changed, F.col("_last.balance")).otherwise(F.col("balance")).cast(MONEY).alias("balance"),
        F.when(existing, F.col("created_at")).otherwise(F.col("_first_at")).alias("created_at"),
        F.when(changed, F.col("_last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def normalized_email(col: str = "email") -> F.Column:
    return F.lower(F.trim(F.col(col)))


def normalized_phone(col: str = "phone") -> F.Column:
    """Digits only, with a leading country code 886 replaced by the trunk prefix 0."""
    digits = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.regexp_replace(digits, "^886", "0")


def shared_contacts(customers: DataFrame) -> DataFrame:
    """Normalised emails and phones held by two or more customers."""
    contacts = customers.select("customer_id", F.lit("email").alias("contact_type"), normalized_email().alias("contact_value")).unionByName(
        customers.select("customer_id", F.lit("phone").alias("contact_type"), normalized_phone().alias("contact_value"))
    )
    return (
        contacts.groupBy("contact_type", "contact_value")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .withColumn("customer_count", F.size("customer_ids").cast("long"))
        .filter(F.col("customer_count") >= 2)
        .select("contact_type", "contact_value", "customer_count", "customer_ids")
    )


def customer_overview(customers: DataFrame, accounts: DataFrame, valid: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per profile: contact, opening balance, volume and alert windows."""
    volume = valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count(F.when(is_large(), 1)).alias("large_count"),
        F.max("ts").alias("last_ts"),
    )
    alert_counts = alerts.groupBy(F.col("key").alias("customer_id")).agg(F.count(F.lit(1)).alias("alert_windows"))
    return (
        customers.select("customer_id", "name", normalized_email().alias("email"))
        .join(accounts.select("customer_id", F.col("balance").alias("account_balance")), "customer_id", "left")
        .join(volume, "customer_id", "left")
        .join(alert_counts, "customer_id", "left")
        .select(
            "customer_id", "name", "email", "account_balance",
            F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
            F.coalesce("total_amount", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_amount"),
            F.coalesce("large_count", F.lit(0)).cast("long").alias("large_count"),
            "last_ts",
            F.coalesce("alert_windows", F.lit(0)).cast("long").alias("alert_windows"),
        )
    )


def contact_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The profile changes whose normalised email or phone differs from the customer's version just before."""
    contact = ["customer_id", normalized_email().alias("email"), normalized_phone().alias("phone")]
    versions = changes.select("change_id", "changed_at", *contact).distinct().unionByName(customers.select(*contact), allowMissingColumns=True)
    # The profile row has no time and comes first.
    order = Window.partitionBy("customer_id").orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    return versions.select(
        "change_id", "customer_id", "changed_at",
        (F.col("email") != F.lag("email").over(order)).alias("email_changed"),
        (F.col("phone") != F.lag("phone").over(order)).alias("phone_changed"),
    ).filter("change_id is not null and (email_changed or phone_changed)")


def debits_around(changes: DataFrame, debits: DataFrame) -> DataFrame:
    """What left each changed customer's account in the day before and the day after the change.

    Changes meet debits by customer and date, so a busy account's debits are spread over its days.
    """
    day = F.expr("interval 24 hours")
    dates = F.sequence(F.to_date(F.col("changed_at") - day), F.to_date(F.col("changed_at") + day))
    near = changes.select("change_id", "customer_id", "changed_at", F.explode(dates).alias("date"))
    moved = debits.select("customer_id", "amount", "ts", F.to_date("ts").alias("date"))
    after = (F.col("ts") >= F.col("changed_at")) & (F.col("ts") < F.col("changed_at") + day)
    before = (F.col("ts") < F.col("changed_at")) & (F.col("ts") >= F.col("changed_at") - day)
    sums = near.join(moved, ["customer_id", "date"]).groupBy("change_id").agg(
        F.count_if(before).alias("debits_before"), F.sum(F.when(before, F.col("amount"))).alias("amount_before"),
        F.count_if(after).alias("debits_after"), F.sum(F.when(after, F.col("amount"))).alias("amount_after"),
        F.count_if(after & is_large()).alias("large_after"),
    )
    return changes.join(sums, "change_id", "left").select(*changes.columns, *[
        F.coalesce(c, F.lit(0)).cast(MONEY_SUM if c.startswith("amount") else "long").alias(c)
        for c in ("debits_before", "amount_before", "debits_after", "amount_after", "large_after")
    ])
