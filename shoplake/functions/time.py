"""Calendar fields of timestamps in UTC, independent of the session time zone.

Computed from the microseconds since the epoch with exact long arithmetic, so
they stay inside whole-stage code generation and are right for any session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    m = _micros(ts)
    days = F.call_function("div", m - F.pmod(m, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    m = _micros(ts)
    return F.call_function("div", F.pmod(m, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_HOUR)).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.weekday(d) + 1).cast("int")
