"""Calendar fields of epoch milliseconds in a chosen time zone.

Days and hours are computed with integer arithmetic on the local epoch
milliseconds, so the result depends only on the ``tz`` argument and never on
the session time zone. ``from_utc_timestamp`` supplies the zone offset at
that instant, so daylight-saving shifts follow the zone's rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Exclusive upper bound of accepted event times: 10000-01-01T00:00:00Z in
# epoch milliseconds. Larger values cannot be formatted as a four-digit year.
MAX_EVENT_MS = 253_402_300_800_000

# 0001-01-01T00:00:00Z.
MIN_MS = -62_135_596_800_000

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+0", "Zulu"}


def representable(ms: Column) -> Column:
    """``ms`` where it lies in the years 0001 to 9999, else null."""
    return F.when((ms >= MIN_MS) & (ms < MAX_EVENT_MS), ms)


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted by the offset of ``tz`` at that instant."""
    if tz in _UTC_NAMES:
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def day_of(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the instant ``ms`` in ``tz``."""
    local = local_millis(ms, tz)
    days = (local - F.pmod(local, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")).cast("string")


def hour_of(ms: Column, tz: str = "UTC") -> Column:
    """Two-digit hour ``00``-``23`` of the instant ``ms`` in ``tz``."""
    local = local_millis(ms, tz)
    hour = (F.pmod(local, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def compact_day(dt: Column) -> Column:
    """``yyyy-MM-dd`` text to ``yyyyMMdd``."""
    return F.regexp_replace(dt, "-", "")
