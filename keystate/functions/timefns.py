"""UTC time buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
work on epoch microseconds so an hour or a day is always a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the UTC bucket of ``micros`` length holding ``ts``."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_minute(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    u = F.unix_micros(_col(ts))
    days = ((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))
