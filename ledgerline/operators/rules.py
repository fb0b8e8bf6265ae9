"""The risk-rule table: its changelog, its current state and its history.

The changelog is keyed by transaction type.  A change with a null ``rule``
deletes the key; null rule fields read as the defaults (10, 1, 1).  Keys are
exact text, so ``'payment'`` is a key of its own and matches no transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import utc_hour_start
from ledgerline.functions.risk import RULE_DEFAULTS, SEED_RULES, risk_score
from ledgerline.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_side
from ledgerline.schemas import RULE_CHANGES_SCHEMA, TRANSACTION_TYPES

RULE_FIELDS = ["base_risk", "amount_multiplier", "time_multiplier"]


def seed_rule_changes(spark: SparkSession, first_seq: int = 0, at: str = "1970-01-01 00:00:00") -> DataFrame:
    """The four seed rules as changelog rows, to publish before any other change."""
    rows = [
        (t, first_seq + i, None, (t, base, am, tm))
        for i, (t, base, am, tm) in enumerate(SEED_RULES)
    ]
    df = spark.createDataFrame(rows, RULE_CHANGES_SCHEMA)
    return df.withColumn("record_ts", F.to_timestamp(F.lit(at)))


def _rule_values(rule_col: str = "rule") -> dict:
    deleted = F.col(rule_col).isNull()
    out = {}
    for name in RULE_FIELDS:
        out[name] = F.when(deleted, F.lit(None).cast("double")).otherwise(
            F.coalesce(F.col(f"{rule_col}.{name}"), F.lit(RULE_DEFAULTS[name]))
        )
    return out


def keyed_changes(changes: DataFrame) -> DataFrame:
    """Changes with a key, each offset once (rows repeating a ``seq`` are identical copies)."""
    return changes.filter(F.col("key").isNotNull()).select("key", "seq", "record_ts", "rule").distinct()


def latest_rules(changes: DataFrame) -> DataFrame:
    """The current rule per key: the change with the greatest offset decides, and
    a deleting change removes the key.

    Columns: type, transaction_type, base_risk, amount_multiplier, time_multiplier.
    """
    last = (
        changes.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "rule"), "seq").alias("last"))
        .select("key", F.col("last.rule").alias("rule"))
        .filter(F.col("rule").isNotNull())
    )
    return last.select(
        F.col("key").alias("type"),
        F.col("rule.transaction_type").alias("transaction_type"),
        *[v.alias(k) for k, v in _rule_values().items()],
    )


def rule_versions(changes: DataFrame) -> DataFrame:
    """Every change of every rule with the span it was in force.

    ``valid_to`` is the record time of the key's next change by offset (null for
    the last).  Deletions are rows with ``deleted`` true and null values.
    """
    w = Window.partitionBy("key").orderBy("seq")
    return keyed_changes(changes).select(
        "key",
        "seq",
        F.col("record_ts").alias("valid_from"),
        F.lead("record_ts").over(w).alias("valid_to"),
        F.col("rule").isNull().alias("deleted"),
        *[v.alias(k) for k, v in _rule_values().items()],
    )


def rules_in_force(changes: DataFrame) -> DataFrame:
    """Rule in force per key over record time, as non-overlapping intervals.

    At time t the rule of a key is the change with the greatest offset among its
    changes with ``record_ts <= t``.  Offsets and record times need not rise
    together, so the rule at each change time is the running ``max_by`` offset
    over all changes up to that time (ties in time included).  Columns: key,
    valid_from, valid_to (exclusive, null = open), has_rule, rule_seq and the rule values.
    """
    upto = Window.partitionBy("key").orderBy("record_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (
        keyed_changes(changes)
        .withColumn("win", F.max_by(F.struct("seq", "rule"), "seq").over(upto))
        .select("key", F.col("record_ts").alias("valid_from"), F.col("win.rule").alias("rule"), F.col("win.seq").alias("rule_seq"))
        .distinct()
    )
    nxt = Window.partitionBy("key").orderBy("valid_from")
    return versions.select(
        "key",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.col("rule").isNotNull().alias("has_rule"),
        F.when(F.col("rule").isNotNull(), F.col("rule_seq")).alias("rule_seq"),
        *[v.alias(k) for k, v in _rule_values().items()],
    )


def attach_rules_asof(
    txns: DataFrame, changes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, fields: list[str] = RULE_FIELDS
) -> DataFrame:
    """Left-join each transaction to the rule of its type in force at its record time.

    One row out per row in.  The interval table is broadcast when its size is
    checked small; otherwise the join is a sort-merge join on the type.
    """
    versions = lookup_side(rules_in_force(changes), max_broadcast_rows)
    v = versions.alias("v")
    t = txns.alias("t")
    cond = (
        (F.col("t.type") == F.col("v.key"))
        & (F.col("t.record_ts") >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("t.record_ts") < F.col("v.valid_to")))
    )
    return t.join(v, cond, "left").select(
        "t.*",
        F.coalesce(F.col("v.has_rule"), F.lit(False)).alias("has_rule"),
        *[F.col(f"v.{k}").alias(k) for k in fields],
    )


def attach_current_rules(txns: DataFrame, changes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join each transaction to today's rule of its type (the final changelog state)."""
    rules = lookup_side(latest_rules(changes).drop("transaction_type"), max_broadcast_rows)
    return txns.join(rules, "type", "left").withColumn("has_rule", F.col("base_risk").isNotNull())


def score(df: DataFrame) -> DataFrame:
    """Add ``risk_score`` to rows carrying flags and attached rule values."""
    return df.withColumn("risk_score", risk_score(has_rule="has_rule"))


def coverage_gaps(txns: DataFrame, changes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per type: records that arrived while no rule was in force for it (they
    score 0), with the record-time range of those records."""
    attached = attach_rules_asof(txns, changes, max_broadcast_rows)
    gap = ~F.col("has_rule")
    return attached.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(gap, 1)).alias("unscored_count"),
        F.min(F.when(gap, F.col("record_ts"))).alias("first_unscored_ts"),
        F.max(F.when(gap, F.col("record_ts"))).alias("last_unscored_ts"),
    )


def hourly_rules(events: DataFrame, changes: DataFrame) -> DataFrame:
    """The rule in force for every transaction type at the start of every UTC hour
    from the first record to the last; nulls where none is."""
    span = events.agg(utc_hour_start(F.min("record_ts")).alias("first"), utc_hour_start(F.max("record_ts")).alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("record_ts"))
    types = F.explode(F.array(*[F.lit(t) for t in TRANSACTION_TYPES]))
    attached = attach_rules_asof(hours.select("record_ts", types.alias("type")), changes, fields=["rule_seq", *RULE_FIELDS])
    return attached.select(F.col("record_ts").alias("hour_start"), "type", "rule_seq", *RULE_FIELDS)
