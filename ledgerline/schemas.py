"""Names, enumerations and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight transaction types and eight statuses of the transaction model.
TRANSACTION_TYPES = (
    "DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT", "REFUND", "FEE", "INTEREST", "ADJUSTMENT",
)
TRANSACTION_STATUSES = (
    "PENDING", "PROCESSING", "COMPLETED", "FAILED", "CANCELLED", "REJECTED", "REVERSED", "SENT",
)

# A transaction of at least this amount is "large"; currency is not considered.
LARGE_AMOUNT = "1000000.00"

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)

# Envelope columns every landed stream row carries: record key, partition of the
# source log, offset (arrival order) and broker record time.
ENVELOPE = ["key", "source_partition", "seq", "record_ts"]
# The six fields the producer fills on every transaction.
CORE = ["transaction_id", "customer_id", "type", "amount", "ts", "status"]

TXN_EVENTS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("high_risk", T.BooleanType()),
    T.StructField("needs_approval", T.BooleanType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("source_account_id", T.StringType()),
    T.StructField("destination_account_id", T.StringType()),
    T.StructField("source_account_type", T.StringType()),
    T.StructField("destination_account_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("last_modified_at", T.TimestampNTZType()),
])

TXN_WIRE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RULE_STRUCT = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("base_risk", T.DoubleType()),
    T.StructField("amount_multiplier", T.DoubleType()),
    T.StructField("time_multiplier", T.DoubleType()),
])

RULE_CHANGES_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("rule", RULE_STRUCT),
])

SEND_ACKS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("acked_at", T.TimestampType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
