"""Record stamps: processed, failed, newly created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.audit import generated_id

FAILURE_REASON_KEY = "failureReason"


def mark_processed(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Status COMPLETED and a last-modified stamp (default: the current time)."""
    now = F.localtimestamp() if now is None else now
    return df.withColumns({"status": F.lit("COMPLETED"), "last_modified_at": now})


def mark_failed(df: DataFrame, reason: Column, now: Column | None = None) -> DataFrame:
    """Status FAILED with ``metadata['failureReason']`` set to ``reason``.

    A null metadata map reads as empty; an earlier reason is replaced and every
    other entry is kept.
    """
    now = F.localtimestamp() if now is None else now
    base = F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>"))
    others = F.map_filter(base, lambda k, v: k != F.lit(FAILURE_REASON_KEY))
    return df.withColumns({
        "status": F.lit("FAILED"),
        "metadata": F.map_concat(others, F.create_map(F.lit(FAILURE_REASON_KEY), reason)),
        "last_modified_at": now,
    })


def stamp_new(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Give incoming rows an id, a payload time and status PENDING where missing.

    The id is derived from the envelope, so a replay gives the same id.  The time
    is in whole seconds, like every payload time.
    """
    now = F.date_trunc("second", F.localtimestamp() if now is None else now).cast("timestamp_ntz")
    return df.withColumns({
        "transaction_id": F.coalesce(F.col("transaction_id"), generated_id(F.lit("new"), "source_partition", "seq")),
        "ts": F.coalesce(F.col("ts"), now),
        "status": F.coalesce(F.col("status"), F.lit("PENDING")),
    })
