"""Time arithmetic on epoch microseconds.

Buckets, cutoffs and day partitions are computed from epoch microseconds rather
than with ``date_trunc`` or interval arithmetic, because those follow the session
time zone: an hour bucket would land on a half hour in Asia/Kolkata and a
24-hour look-back would span 23 hours across a daylight-saving change.
Everything here is therefore UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(instant: datetime) -> datetime:
    """Return ``instant`` as an aware UTC datetime; naive values are taken as UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def to_micros(instant: datetime) -> int:
    """Exact epoch microseconds of an instant (naive means UTC)."""
    delta = as_utc(instant) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def duration_micros(span: timedelta) -> int:
    return (span.days * 86_400 + span.seconds) * MICROS_PER_SECOND + span.microseconds


def instant(value: datetime) -> Column:
    """A timestamp literal built from epoch microseconds, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def floor_micros(micros: int, width_us: int) -> int:
    return micros - micros % width_us


def ceil_micros(micros: int, width_us: int) -> int:
    return -floor_micros(-micros, width_us)


def floor_hour(value: datetime) -> datetime:
    return from_micros(floor_micros(to_micros(value), MICROS_PER_HOUR))


def ceil_hour(value: datetime) -> datetime:
    return from_micros(ceil_micros(to_micros(value), MICROS_PER_HOUR))


def utc_date(value: datetime) -> date:
    return as_utc(value).date()


def lookback_cutoff(as_of: datetime, lookback: timedelta) -> datetime:
    """The instant ``as_of - lookback``; the stand-in for ``NOW() - INTERVAL ...``."""
    return from_micros(to_micros(as_of) - duration_micros(lookback))


def time_bucket(ts: str | Column, width: timedelta = timedelta(hours=1)) -> Column:
    """Floor a timestamp to the start of its half-open bucket of ``width``, aligned to the UTC epoch.

    ``pmod`` keeps the floor correct for instants before 1970 as well.
    """
    width_us = duration_micros(width)
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(width_us)))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    u = F.unix_micros(_col(ts))
    days = ((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, keeping microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )


def refresh_window(
    as_of: datetime,
    start_offset: timedelta = timedelta(days=3),
    end_offset: timedelta = timedelta(hours=1),
) -> tuple[datetime, datetime]:
    """The hour buckets a scheduled rollup refresh recomputes: ``[start, end)``.

    The start is ``as_of - start_offset`` rounded up to the hour and the end is
    ``as_of - end_offset`` rounded down, so only buckets wholly inside the policy
    window are rebuilt: 70 buckets, or 71 when ``as_of`` is on the hour.
    """
    start = ceil_hour(lookback_cutoff(as_of, start_offset))
    end = floor_hour(lookback_cutoff(as_of, end_offset))
    return start, end


def days_overlapping(start: datetime, end: datetime | None) -> tuple[date, date | None]:
    """First and last UTC dates that intersect ``[start, end)``; the last is None when open."""
    first = utc_date(start)
    if end is None:
        return first, None
    last = utc_date(from_micros(to_micros(end) - 1))
    return first, last
