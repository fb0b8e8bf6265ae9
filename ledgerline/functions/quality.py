"""Why a landed transaction record is left out of the analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import TRANSACTION_TYPES


def invalid_reason() -> Column:
    """The first reason a record is invalid, or null for a valid record."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("ts").isNull(), F.lit("missing_time"))
        .when(F.col("type").isNull(), F.lit("missing_type"))
        .when(~F.col("type").isin(*TRANSACTION_TYPES), F.lit("bad_type"))
    )
