"""Event days and instants from epoch seconds.

Pass times are epoch seconds.  Every expression here is independent of the
session time zone: days are computed with integer arithmetic on the epoch
(shifted by the zone's offset at that instant), and instants are built from
epoch values, so a job gives the same answer whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(time, tz: str = "UTC") -> Column:
    """Epoch seconds shifted to the wall clock of ``tz`` (whole seconds)."""
    t = _col(time)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return t
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(t), tz))


def day_index(time, tz: str = "UTC") -> Column:
    """Days since 1970-01-01 of the calendar date of ``time`` in ``tz``."""
    return F.floor(local_seconds(time, tz) / F.lit(SECONDS_PER_DAY)).cast("int")


def event_day(time, tz: str = "UTC") -> Column:
    """Calendar date (DateType) of epoch-seconds ``time`` in zone ``tz``."""
    return F.date_from_unix_date(day_index(time, tz))


def instant(epoch) -> Column:
    """A TimestampType instant from epoch seconds."""
    return F.timestamp_seconds(_col(epoch))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.unix_seconds(_col(ts))


def epoch_seconds_exact(ts) -> Column:
    """Fractional epoch seconds of a timestamp, to the microsecond."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def wall_clock(epoch, tz: str = "UTC") -> Column:
    """Zone-less timestamp showing the wall clock of ``tz`` at epoch seconds.

    Built by adding seconds to the zone-less epoch, so no session zone is
    involved; other zones are then converted explicitly.
    """
    utc = F.timestamp_add("SECOND", _col(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def format_epoch(epoch, pattern: str, tz: str = "UTC") -> Column:
    """Render epoch seconds with a datetime ``pattern`` on the clock of ``tz``."""
    return F.date_format(wall_clock(epoch, tz), pattern)
