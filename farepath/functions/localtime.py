"""Local calendar date and hour of epoch-millisecond instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farepath.schemas import DEFAULTS

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Reach of TIMESTAMP and DATE on either side of 1970, a little less than their full range.
TIMESTAMP_MS = 9_000_000_000_000_000
DATE_DAYS = 2_100_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_ms(epoch_ms, tz: str = DEFAULTS.tz) -> Column:
    """Wall-clock time in ``tz`` of an instant, as milliseconds of a UTC-based calendar.

    Instants beyond the range of a timestamp keep their UTC time.
    """
    ms = _col(epoch_ms)
    held = F.when(ms.between(-TIMESTAMP_MS, TIMESTAMP_MS), ms)
    return F.coalesce(F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(held), tz)), ms)


def local_date(epoch_ms, tz: str = DEFAULTS.tz) -> Column:
    """Calendar date in ``tz`` (daylight saving applied) of the instant ``epoch_ms``; null where DATE cannot hold it."""
    days = F.floor(local_wall_ms(epoch_ms, tz) / DAY_MS)
    days = F.when(days.between(-DATE_DAYS, DATE_DAYS), days).cast("int")
    return F.date_from_unix_date(days)


def local_hour(epoch_ms, tz: str = DEFAULTS.tz) -> Column:
    """Wall-clock hour 0-23 in ``tz`` of the instant ``epoch_ms``."""
    return F.floor(F.pmod(local_wall_ms(epoch_ms, tz), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def floor_instant(epoch_ms, step_ms: int) -> Column:
    """Instant rounded down to a multiple of ``step_ms`` since the epoch, as a TIMESTAMP."""
    ms = _col(epoch_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(step_ms)))
