"""Local-time buckets for many time zones in one job.

Timestamps are instants.  A system's wall clock comes from its IANA zone,
carried as a column, so one query can bucket rows of systems in different
zones.  Hour buckets are computed on the instant line so that the repeated
autumn hour stays two buckets and half-hour zones get ``:30`` instants;
day, month and year buckets go through local midnight.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: _dt.datetime) -> Column:
    """A timestamp literal; a datetime without a zone is in UTC, wherever the job is started."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")

_HOUR_MICROS = 3_600 * 1_000_000

FREQ_UNITS = {"h": "hour", "d": "day", "m": "month", "y": "year"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall(ts, tz) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz`` (as a TIMESTAMP whose
    UTC rendering is the local time)."""
    return F.from_utc_timestamp(_col(ts), _col(tz))


def local_time_ntz(ts, tz) -> Column:
    """Wall-clock time as TIMESTAMP_NTZ (the session zone is UTC)."""
    return local_wall(ts, tz).cast("timestamp_ntz")


def hour_start(ts, tz) -> Column:
    """UTC instant where the local hour containing ``ts`` began."""
    ts = _col(ts)
    into_hour = F.pmod(F.unix_micros(local_wall(ts, tz)), F.lit(_HOUR_MICROS))
    return F.timestamp_micros(F.unix_micros(ts) - into_hour)


def period_start(ts, tz, unit: str) -> Column:
    """UTC instant of local midnight starting the day, month or year of ``ts``."""
    if unit == "hour":
        return hour_start(ts, tz)
    return F.to_utc_timestamp(F.date_trunc(unit, local_wall(ts, tz)), _col(tz))


def day_start(ts, tz) -> Column:
    return period_start(ts, tz, "day")


def month_start(ts, tz) -> Column:
    return period_start(ts, tz, "month")


def year_start(ts, tz) -> Column:
    return period_start(ts, tz, "year")


def bucket(ts, tz, freq: str) -> Column:
    """Bucket start for a frequency letter: h, d, m (month) or y."""
    try:
        unit = FREQ_UNITS[freq]
    except KeyError:
        raise ValueError(f"unknown frequency {freq!r}; use one of h, d, m, y") from None
    return period_start(ts, tz, unit)


def local_year(ts, tz) -> Column:
    return F.year(local_wall(ts, tz))


def local_month(ts, tz) -> Column:
    return F.month(local_wall(ts, tz))


def parse_local_hour(text, tz) -> Column:
    """Instant of a local ``YYYYMMDDHH`` hour in zone ``tz``; NULL if invalid.
    A bound in a repeated autumn hour means its first occurrence."""
    wall = F.try_to_timestamp(_col(text), F.lit("yyyyMMddHH"))
    return F.to_utc_timestamp(wall, _col(tz))


def local_to_instant(wall, tz) -> Column:
    """Instant of a local wall time (TIMESTAMP or TIMESTAMP_NTZ) in ``tz``."""
    return F.to_utc_timestamp(_col(wall).cast("timestamp"), _col(tz))


def utc_offset_text(ts, tz) -> Column:
    """UTC offset in force at ``ts`` in ``tz``, as ``+HH:MM`` or ``-HH:MM``."""
    ts = _col(ts)
    seconds = F.unix_seconds(local_wall(ts, tz)) - F.unix_seconds(ts)
    magnitude = F.abs(seconds)
    return F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((magnitude / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((magnitude % 3600) / 60).cast("int").cast("string"), 2, "0"),
    )


def iso_local(ts, tz) -> Column:
    """ISO 8601 local time with offset, e.g. ``2024-03-10T00:00:00-05:00``."""
    return F.concat(
        F.date_format(local_wall(ts, tz), "yyyy-MM-dd'T'HH:mm:ss"),
        utc_offset_text(ts, tz),
    )
