"""Event-time expressions over epoch milliseconds, all in UTC.

None of these depends on the session time zone: days and hours are cut on
the epoch-millisecond value itself.  A line can hold any number as its time.
Those outside the years 1 to 9999 have no timestamp, day or hour: they give
null, so such tweets share one row without a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# The first millisecond of the year 1 and the last one of the year 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _dated(ms: Column, value: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), value)


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return _dated(ms, F.timestamp_millis(ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar date holding an epoch-millisecond instant."""
    days = ((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")
    return _dated(ms, F.date_from_unix_date(days))


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    return _dated(ms, F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS))))


def lag_ms(arrived_at: Column, ms: Column) -> Column:
    """How long after an epoch-millisecond instant something arrived; null beyond 64 bits."""
    return F.try_subtract(F.unix_millis(arrived_at), ms)


def ms_to_us(ms: Column) -> Column:
    """Epoch milliseconds as microseconds; times outside the years 1 to 9999 become their ends."""
    return F.least(F.greatest(ms, F.lit(FIRST_MS)), F.lit(LAST_MS)) * 1000
