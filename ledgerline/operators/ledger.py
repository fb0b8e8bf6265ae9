"""The account ledger: posting every transaction to its customer's account.

Postings of one account apply in arrival order ``(seq, source_partition)``
from the opening balance and version.  DEPOSIT credits; every other type debits
and is refused when ``balance < amount``; a refusal changes nothing; each
accepted posting adds one to the version.  A transaction whose customer has no
account is refused.  Negative amounts are applied as they are.

Whether a debit is accepted depends on which earlier debits were, so the ledger
is a fold, not a running sum.  Opening rows and transactions are shuffled together by
customer, sorted within each partition, and folded by an Arrow batch function
that keeps O(1) state (the current account) across batches.  No group is ever
held in memory, and the sort spills like any other.

A busy account would keep one task at work with all of its postings.  Its postings are cut
into blocks of offsets, which are folded in parallel once the balance at the start of each is
known.  To find these balances, every block is first summed as if nothing were refused.
Where even that leaves the balance at or above zero throughout, the sum stands.
Only the other blocks are gone through posting by posting, and then only with their amounts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordered import DEFAULT_BLOCK_ROWS
from ledgerline.schemas import MONEY, MONEY_SUM

INSUFFICIENT = "insufficient balance"
NO_ACCOUNT = "no account"
CREDIT_TYPES = ("DEPOSIT",)

POSTING_COLUMNS = [
    "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id", "type",
    "amount", "ts", "status",
]


def _fold_batches(batches):
    """Fold sorted rows: opening rows (kind 0) set an account, postings (kind 1) apply to it."""
    current = object()
    balance = None
    version = None
    for rb in batches:
        n = rb.num_rows
        accounts = list(zip(rb.column("customer_id").to_pylist(), rb.column("_block").to_pylist()))
        kinds = rb.column("_kind").to_pylist()
        cents = rb.column("_cents").to_pylist()
        credits = rb.column("_credit").to_pylist()
        open_versions = rb.column("_open_version").to_pylist()
        keep = [False] * n
        accepted = [None] * n
        reasons = [None] * n
        before = [None] * n
        after = [None] * n
        versions = [None] * n
        for i in range(n):
            if accounts[i] != current:
                current = accounts[i]
                balance = None
                version = None
            if kinds[i] == 0:
                balance = cents[i]
                version = open_versions[i]
                continue
            keep[i] = True
            if balance is None:
                accepted[i] = False
                reasons[i] = NO_ACCOUNT
                continue
            before[i] = balance
            amount = cents[i]
            if credits[i]:
                balance += amount
                version += 1
                accepted[i] = True
            elif balance < amount:
                accepted[i] = False
                reasons[i] = INSUFFICIENT
            else:
                balance -= amount
                version += 1
                accepted[i] = True
            after[i] = balance
            versions[i] = version
        mask = pa.array(keep, pa.bool_())
        out = rb.drop_columns(["_block", "_kind", "_cents", "_credit", "_open_version"])
        out = out.append_column("_accepted", pa.array(accepted, pa.bool_()))
        out = out.append_column("failure_reason", pa.array(reasons, pa.string()))
        out = out.append_column("_before_cents", pa.array(before, pa.int64()))
        out = out.append_column("_after_cents", pa.array(after, pa.int64()))
        out = out.append_column("version", pa.array(versions, pa.int64()))
        yield out.filter(mask)


def _cents(col: str) -> F.Column:
    return (F.col(col) * F.lit(100)).cast("long")


def _money(cents_col: str) -> F.Column:
    return (F.col(cents_col).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def busy_customers(records: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> list[str]:
    """Customers with more than ``block_rows`` records; there are at most one for each ``block_rows`` records of the table."""
    counted = records.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return sorted(r["customer_id"] for r in counted.filter(F.col("n") > block_rows).collect())


def _balances_at_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Balance and version at the start of each block of an account, from sorted rows: its opening values (``_version`` is set),
    the sums of blocks without refusals (``_accepted`` is set) and the postings of the others."""
    current, balance, version = object(), None, None
    for rb in batches:
        customers, blocks = np.array(rb["customer_id"].to_pylist(), dtype=object), rb["_block"].to_numpy()
        versions, accepted = rb["_version"].to_pylist(), rb["_accepted"].to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], (customers[1:] != customers[:-1]) | (blocks[1:] != blocks[:-1])])[: len(blocks)])
        out = []
        for start, end in zip(starts, [*starts[1:], len(blocks)]):
            if versions[start] is not None:
                current = (customers[start], blocks[start])
                balance, version = rb["_cents"][start].as_py(), versions[start]
                continue
            if (customers[start], blocks[start]) != current:
                current = (customers[start], blocks[start])
                out.append((*current, balance, version))
            if accepted[start] is not None:
                balance += rb["_cents"][start].as_py()
                version += accepted[start]
                continue
            part = rb.slice(start, end - start)
            for amount, credit in zip(part["_cents"].to_pylist(), part["_credit"].to_pylist()):
                if credit:
                    balance += amount
                    version += 1
                elif balance >= amount:
                    balance -= amount
                    version += 1
        columns = zip(*out) if out else [[]] * 4
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["customer_id", "_block", "_cents", "_open_version"])


def _block_openings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """``customer_id``, ``_block``, ``_cents`` and ``_open_version`` at the start of every block of ``accounts``' postings."""
    block = ["customer_id", "_block"]
    thin = postings.select(*block, "seq", "source_partition", "_cents", "_credit").join(accounts.select("customer_id"), "customer_id", "left_semi")
    change = F.when(F.col("_credit"), F.col("_cents")).otherwise(-F.col("_cents"))
    within = Window.partitionBy(*block).orderBy("seq", "source_partition").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    debit = ~F.col("_credit")
    sums = thin.withColumns({"_change": change, "_running": F.sum(change).over(within)}).groupBy(*block).agg(
        F.sum("_change").alias("_sum"),
        F.count(F.lit(1)).alias("_accepted"),
        F.coalesce(F.min(F.when(debit, F.col("_running"))), F.lit(0)).alias("_lowest"),
        F.coalesce(F.min(F.when(debit, F.col("_cents"))), F.lit(0)).alias("_least_debit"),
    )
    # A refusal leaves more in the account than the sums expect, unless the debit was negative.
    account = Window.partitionBy("customer_id")
    earlier = account.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    expected = _cents("balance") + F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
    sure = (expected + F.col("_lowest") >= 0) & (F.min("_least_debit").over(account) >= 0)
    sums = sums.join(accounts.select("customer_id", "balance"), "customer_id").withColumn("_sure", sure)
    steps = (
        accounts.select("customer_id", F.lit(-1).cast("long").alias("_block"), _cents("balance").alias("_cents"), F.col("version").cast("long").alias("_version"))
        .unionByName(sums.filter("_sure").select(*block, F.col("_sum").alias("_cents"), "_accepted"), allowMissingColumns=True)
        .unionByName(thin.join(sums.filter("NOT _sure").select(*block), block, "left_semi"), allowMissingColumns=True)
    )
    ordered = steps.repartition("customer_id").sortWithinPartitions("customer_id", "_block", "seq", "source_partition")
    return ordered.mapInArrow(_balances_at_blocks, "customer_id string, _block long, _cents long, _open_version long")


def post_ledger(
    txns: DataFrame,
    accounts: DataFrame,
    carry: list[str] | None = None,
    credit_types: tuple[str, ...] = CREDIT_TYPES,
    busy: Iterable[str] = (),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One outcome row per transaction row.

    Output: the ``carry`` columns (default: envelope and core fields) with
    ``status`` COMPLETED or FAILED, ``failure_reason``, ``balance_before``,
    ``balance_after`` and ``version`` (nulls without an account) and ``accepted``.

    The postings of the ``busy`` customers (see ``busy_customers``) are folded in blocks of
    ``block_rows`` offsets, by many tasks; the result is the same.
    """
    carry = list(carry or POSTING_COLUMNS)
    busy = list(busy)
    schema_fields = {f.name: f.dataType for f in txns.schema.fields}
    is_busy = F.coalesce(F.col("customer_id").isin(busy), F.lit(False))
    whole = F.lit(0).cast("long")
    postings = txns.select(
        *carry,
        (F.when(is_busy, F.floor(F.col("seq") / block_rows)).otherwise(whole) if busy else whole).alias("_block"),
        F.lit(1).alias("_kind"),
        _cents("amount").alias("_cents"),
        F.col("type").isin(*credit_types).alias("_credit"),
        F.lit(None).cast("long").alias("_open_version"),
    )
    openings = accounts.select("customer_id", whole.alias("_block"), _cents("balance").alias("_cents"), F.col("version").cast("long").alias("_open_version"))
    if busy:
        openings = openings.filter(~is_busy).unionByName(_block_openings(postings.filter(is_busy), accounts.filter(is_busy)))
    opening = openings.select(
        *[
            (F.col("customer_id") if c == "customer_id" else F.lit(None).cast(schema_fields[c]).alias(c))
            for c in carry
        ],
        "_block",
        F.lit(0).alias("_kind"),
        "_cents",
        F.lit(False).alias("_credit"),
        "_open_version",
    )
    rows = (
        postings.unionByName(opening)
        .repartition("customer_id", "_block")
        .sortWithinPartitions("customer_id", "_block", "_kind", "seq", "source_partition")
    )
    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name not in ("_block", "_kind", "_cents", "_credit", "_open_version")]
        + [
            T.StructField("_accepted", T.BooleanType()),
            T.StructField("failure_reason", T.StringType()),
            T.StructField("_before_cents", T.LongType()),
            T.StructField("_after_cents", T.LongType()),
            T.StructField("version", T.LongType()),
        ]
    )
    folded = rows.mapInArrow(_fold_batches, out_schema)
    return folded.select(
        *[c for c in carry if c != "status"],
        F.when(F.col("_accepted"), F.lit("COMPLETED")).otherwise(F.lit("FAILED")).alias("status"),
        "failure_reason",
        _money("_before_cents").alias("balance_before"),
        _money("_after_cents").alias("balance_after"),
        "version",
        F.col("_accepted").alias("accepted"),
    )


def attach_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions with their customer's account (null columns without one)."""
    acct = accounts.select(
        "customer_id", F.col("balance").alias("account_balance"), F.col("version").alias("account_version")
    )
    return txns.join(acct, "customer_id", "left")


def missing_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose customer has no account; the ledger refuses them."""
    return txns.join(accounts.select("customer_id"), "customer_id", "left_anti")


def posting_outcomes(postings: DataFrame) -> DataFrame:
    """The published outcome rows: envelope, core fields, status, reason, balance and version."""
    return postings.select(*POSTING_COLUMNS, "failure_reason", "balance_after", "version")


# Within an account the version rises by one with every accepted posting and
# rows sharing a version share the balance after them, so the version orders an
# account's rows wherever only balances are needed: the last row is one with the
# greatest version, and the balance before a row is the balance at its
# ``version - accepted``.  Ordering by a long keeps these aggregates hash-based.


def _before_version() -> F.Column:
    return F.col("version") - F.col("accepted").cast("long")


def closing_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account table after all postings: balance and version after each
    account's last posting, the opening values when none was accepted.

    ``last_transaction_time`` becomes the payload time of the last accepted posting.
    """
    closing = postings.filter(F.col("balance_after").isNotNull()).groupBy("customer_id").agg(
        F.max_by("balance_after", "version").alias("_balance"),
        F.max("version").alias("_version"),
        F.max_by(F.col("ts"), F.when(F.col("accepted"), F.col("version"))).alias("_last_accepted_ts"),
    )
    return accounts.join(closing, "customer_id", "left").select(
        "customer_id",
        "name",
        F.coalesce(F.col("_balance"), F.col("balance")).cast(MONEY).alias("balance"),
        F.coalesce(F.col("_version"), F.col("version")).cast("long").alias("version"),
        F.coalesce(F.col("_last_accepted_ts"), F.col("last_transaction_time")).alias("last_transaction_time"),
    )


def open_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """An account at version 0 for every customer that has none (balance and name copied)."""
    return customers.join(accounts.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "name", F.col("balance").cast(MONEY).alias("balance"), F.lit(0).cast("long").alias("version")
    )


def _is_credit() -> F.Column:
    return F.col("type").isin(*CREDIT_TYPES)


def account_totals(postings: DataFrame) -> DataFrame:
    """Per customer with an account: credits, debits, accepted and refused counts,
    and the closing balance and version (after the last row by offset)."""
    zero = F.lit(0).cast(MONEY)
    return postings.filter(F.col("balance_after").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("accepted") & _is_credit(), F.col("amount"))), zero).cast(MONEY_SUM).alias("credits"),
        F.coalesce(F.sum(F.when(F.col("accepted") & ~_is_credit(), F.col("amount"))), zero).cast(MONEY_SUM).alias("debits"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_count"),
        F.count(F.when(~F.col("accepted"), 1)).alias("refused_count"),
        F.max_by("balance_after", "version").alias("closing_balance"),
        F.max("version").alias("closing_version"),
    )


def reconcile(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Check closing = opening + credits - debits and version = opening + accepted."""
    t = account_totals(postings)
    joined = t.join(
        accounts.select(
            "customer_id", F.col("balance").alias("opening_balance"), F.col("version").alias("opening_version")
        ),
        "customer_id",
    )
    return joined.select(
        "customer_id", "opening_balance", "opening_version", "credits", "debits",
        "accepted_count", "refused_count", "closing_balance", "closing_version",
        (
            ((F.col("opening_balance") + F.col("credits") - F.col("debits")) == F.col("closing_balance"))
            & ((F.col("opening_version") + F.col("accepted_count")) == F.col("closing_version"))
        ).alias("balanced"),
    )


def daily_statements(postings: DataFrame) -> DataFrame:
    """Per account and payload day: balance before the day's first posting and
    after its last, credits, debits, accepted and refused counts."""
    zero = F.lit(0).cast(MONEY)
    with_acct = postings.filter(F.col("balance_after").isNotNull())
    return with_acct.groupBy("customer_id", F.to_date("ts").alias("day")).agg(
        F.min_by("balance_before", _before_version()).cast(MONEY).alias("opening_balance"),
        F.max_by("balance_after", "version").cast(MONEY).alias("closing_balance"),
        F.coalesce(F.sum(F.when(F.col("accepted") & _is_credit(), F.col("amount"))), zero).cast(MONEY_SUM).alias("credits"),
        F.coalesce(F.sum(F.when(F.col("accepted") & ~_is_credit(), F.col("amount"))), zero).cast(MONEY_SUM).alias("debits"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_count"),
        F.count(F.when(~F.col("accepted"), 1)).alias("refused_count"),
    )


def daily_balance_series(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and every payload day of the span: the balance at the end of
    the day (the statement's closing balance), carried forward over days
    without postings; days before an account's first posting show its opening
    balance.  The span is the first to the last statement day of all accounts.

    Each account gets one row per day of the span, and the carry-forward is a
    window over one account's days, so no window grows with the number of postings.
    """
    first_day = statements.agg(F.min("day")).scalar()
    last_day = statements.agg(F.max("day")).scalar()
    grid = accounts.select(
        "customer_id",
        F.col("balance").alias("_opening"),
        F.explode(F.sequence(first_day, last_day)).alias("day"),
    )
    days = grid.join(statements.select("customer_id", "day", "closing_balance"), ["customer_id", "day"], "left")
    upto = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "customer_id",
        "day",
        F.coalesce(F.last("closing_balance", ignorenulls=True).over(upto), F.col("_opening")).cast(MONEY).alias("balance"),
        F.col("closing_balance").isNotNull().alias("posted"),
    )
