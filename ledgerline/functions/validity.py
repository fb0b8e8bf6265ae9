"""Which landed transaction records the jobs use.

A record is *valid* when customer id, amount and payload time are present and
its type is exactly one of the eight upper-case type names.  Rows landed twice
with the same ``(source_partition, seq)`` are copies of one record and count
once; a producer retry under a new offset is a separate record and counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import CORE, ENVELOPE, LARGE_AMOUNT, TRANSACTION_TYPES

RECORD_ID = ["source_partition", "seq"]
# The envelope and the six core fields: what most jobs read of a record.
RECORD_COLUMNS = ENVELOPE + CORE


def is_valid() -> Column:
    """True for rows the analytics accept (see module doc)."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("type").isin(*TRANSACTION_TYPES)
    )


def is_large(amount: str | Column = "amount") -> Column:
    """Amount at or above the large-transaction threshold."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col >= F.lit(LARGE_AMOUNT).cast("decimal(15,2)")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(source_partition, seq)``: drops copies landed twice.

    Copies are identical rows, so removing repeated rows is exact.  This is a
    hash aggregate keyed on the row, combined map-side before the shuffle.  Map
    columns cannot be grouped on, so they travel as their entries sorted by key
    and are rebuilt after.  Project the columns a job needs before calling this,
    so the shuffle carries only those.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.distinct()
    as_entries = df.withColumns({m: F.array_sort(F.map_entries(m)) for m in maps})
    return as_entries.distinct().withColumns({m: F.map_from_entries(m) for m in maps})


def _project(df: DataFrame, columns: list[str] | None) -> DataFrame:
    return df if columns is None else df.select(*columns)


def valid_records(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid records, each landed record once, with ``columns`` (default: all).

    The filter comes first so that it is pushed into the Parquet scan and the
    de-duplicating shuffle only carries accepted rows and needed columns.
    """
    return distinct_records(_project(events.filter(is_valid()), columns))


def counted_records(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid normal (not large) records with a record key: the rows the keyed
    aggregates (net balance, velocity windows, hourly statistics) count."""
    cols = RECORD_COLUMNS if columns is None else columns
    return valid_records(events.filter(is_valid() & ~is_large() & F.col("key").isNotNull()), cols)
