"""Clock helpers that do not depend on the session time zone.

``record_ts`` is a UTC instant (``TIMESTAMP``); payload times (``ts``) are
wall-clock values without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP`` column."""
    return F.unix_micros(_col(c))


def wall_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` wall-clock value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(instant_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(c: str | Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(instant_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def is_night(ts: str | Column = "ts") -> Column:
    """Payload hour 23 or 0 to 5: the hours the risk score treats as night."""
    h = F.hour(_col(ts))
    return (h == 23) | (h <= 5)
