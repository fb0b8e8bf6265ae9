"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap however large
    the side turns out to be.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is small enough, else unchanged.

    Beyond the bound the planner falls back to a shuffled sort-merge join, and
    adaptive execution splits skewed partitions of the large side.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
