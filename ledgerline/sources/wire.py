"""Raw JSON transaction records: decoding, quarantine and schema-drift report.

A wire record is the envelope plus ``value``: one camelCase JSON transaction.
Decoding reads every field as text first, so that the checks see what was sent
(a number and a string holding one are both accepted as amounts) and a bad field
never turns the whole record into nulls.  Amounts are re-read as a wide decimal
so that a third decimal place is caught rather than rounded away.  Only strict JSON
counts: one object with nothing after it, and double quotes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY, TRANSACTION_STATUSES, TRANSACTION_TYPES

# Top-level property names of the transaction's JSON form.
KNOWN_PROPERTIES = (
    "transactionId", "customerId", "type", "amount", "currency", "timestamp", "timezone", "status",
    "highRisk", "needsApproval", "riskScore", "sourceAccountId", "destinationAccountId",
    "sourceAccountType", "destinationAccountType", "description", "reference", "category",
    "metadata", "createdBy", "createdAt", "lastModifiedBy", "lastModifiedAt", "largeTransaction",
)

_TEXT_FIELDS = [
    "transactionId", "customerId", "type", "amount", "timestamp", "status",
    "highRisk", "needsApproval", "currency",
]
_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in _TEXT_FIELDS) + ", `_corrupt` string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Payload time on the wire: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
WIDE_AMOUNT = "decimal(38,24)"
# What a wide amount rounds away: a digit other than 0 after its 24th decimal.
FINER_AMOUNT = r'"amount"\s*:\s*"?-?[0-9]+\.[0-9]{24,}[1-9]'
# Amounts must fit DECIMAL(15,2): at most two decimals, below 10^13 in magnitude.
AMOUNT_LIMIT = "10000000000000"

REASONS = ("not_json", "missing_field", "bad_type", "bad_timestamp", "bad_amount", "bad_status")


def _wall_time(text: Column) -> Column:
    parts = [F.regexp_extract(text, TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
    well_formed = text.rlike(TIMESTAMP_PATTERN)
    return F.when(well_formed, F.try_make_timestamp_ntz(*parts))


def _created_at(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(
        (n == 5) | (n == 6),
        F.try_make_timestamp_ntz(
            arr[0], arr[1], arr[2], arr[3], arr[4],
            F.when(n == 6, arr[5]).otherwise(F.lit(0)),
        ),
    )


def _repaired(field: str, text: Column) -> Column:
    """A property without faults of form: blanks, small letters, a T within the time, a customer named only by the key."""
    if field == "customerId":
        return F.coalesce(text, F.col("key"))
    if field in ("type", "status"):
        return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
    if field == "timestamp":
        return F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\z", "$1 $2")
    return text


def parse_wire(raw: DataFrame, repair: bool = False) -> DataFrame:
    """Envelope plus every field and check of the decoded record, and ``reason``
    (null for a record that decodes).  With ``repair``, faults of form are mended first."""
    j = F.from_json(F.col("value"), _TEXT_SCHEMA, _JSON_OPTIONS)
    # Read as text, a number goes through a double; read as a decimal, it keeps its digits.
    typed = F.from_json("value", f"`amount` {WIDE_AMOUNT}, `createdAt` array<int>")
    parsed = raw.withColumns({
        "_keys": F.json_object_keys("value"),
        "_values": F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))),
        "_j": j,
        "_amount_wide": F.when(j["amount"].rlike(AMOUNT_PATTERN), typed["amount"]),
        "_created": typed["createdAt"],
    })
    one_object = F.col("_keys").isNotNull() & F.coalesce(F.col("_values") == 1, F.lit(False))

    def g(field: str) -> Column:
        text = F.col("_j").getField(field)
        return _repaired(field, text) if repair else text

    ts = _wall_time(g("timestamp"))
    amount_ok = (
        F.col("_amount_wide").isNotNull()
        & (F.col("_amount_wide") == F.round(F.col("_amount_wide"), 2))
        & (F.abs(F.col("_amount_wide")) < F.lit(AMOUNT_LIMIT).cast(WIDE_AMOUNT))
        & ~F.col("value").rlike(FINER_AMOUNT)
    )
    reason = (
        F.when(~one_object | g("_corrupt").isNotNull(), F.lit("not_json"))
        .when(
            g("customerId").isNull() | g("amount").isNull() | g("type").isNull() | g("timestamp").isNull(),
            F.lit("missing_field"),
        )
        .when(~g("type").isin(*TRANSACTION_TYPES), F.lit("bad_type"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(g("status").isNotNull() & ~g("status").isin(*TRANSACTION_STATUSES), F.lit("bad_status"))
    )
    fields = F.struct(
        g("transactionId").alias("transaction_id"),
        g("customerId").alias("customer_id"),
        g("type").alias("type"),
        F.when(amount_ok, F.col("_amount_wide").cast(MONEY)).alias("amount"),
        ts.alias("ts"),
        g("status").alias("status"),
        F.coalesce(F.lower(g("highRisk")) == "true", F.lit(False)).alias("high_risk"),
        F.coalesce(F.lower(g("needsApproval")) == "true", F.lit(False)).alias("needs_approval"),
        g("currency").alias("currency"),
        _created_at(F.col("_created")).alias("created_at"),
        reason.alias("reason"),
        F.col("_keys").alias("properties"),
    )
    # The decoded record passes through a one-row inline: filters on its fields
    # then stay above it, so each value is parsed once rather than once more for
    # every filter the optimizer would push below the parse.
    return parsed.select(
        "key", "source_partition", "seq", "record_ts", "value", F.inline(F.array(fields))
    )


def distinct_wire(raw: DataFrame) -> DataFrame:
    """Each wire record once (rows repeating ``(source_partition, seq)`` are identical copies)."""
    return raw.select("key", "source_partition", "seq", "record_ts", "value").distinct()


DECODED_COLUMNS = [
    "key", "source_partition", "seq", "record_ts", "transaction_id", "customer_id", "type",
    "amount", "ts", "status", "high_risk", "needs_approval", "currency", "created_at",
]


def decode_records(raw: DataFrame) -> DataFrame:
    """Typed transactions from the records that decode; unknown properties ignored."""
    return parse_wire(distinct_wire(raw)).filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantine_malformed(raw: DataFrame) -> DataFrame:
    """Records that do not decode, unchanged, with the first reason that applies."""
    return (
        parse_wire(distinct_wire(raw))
        .filter(F.col("reason").isNotNull())
        .select("key", "source_partition", "seq", "record_ts", "value", "reason")
    )


def unknown_properties(raw: DataFrame) -> DataFrame:
    """How often each unknown top-level property appears among well-formed objects."""
    parsed = parse_wire(distinct_wire(raw)).filter(F.col("reason").isNull() | (F.col("reason") != "not_json"))
    return (
        parsed.select("source_partition", "seq", F.explode(F.array_distinct("properties")).alias("property"))
        .filter(~F.col("property").isin(*KNOWN_PROPERTIES))
        .groupBy("property")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
