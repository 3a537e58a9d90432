"""Activity queries over the hourly (or daily) trip tables.

``activity`` sums trips and returns per hour, local day, month or year.
The station and vehicle dimensions each have three modes: ``None`` sums over
the dimension (its output column is NULL), ``"all"`` groups by it, and any
other value filters to that exact ID (text, leading zeros kept) and groups.

Range bounds are local ``YYYYMMDDHH`` hours in each system's zone, both ends
inclusive.  Because the zone differs per system, the exact bound is a per-row
comparison; a zone-independent superset of it (local time minus 14 hours to
plus 12 hours) is added as a literal filter so the Parquet scan can skip row
groups, and stored tables partitioned by local month are pruned by month.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import sum_long, with_zone

ALL = "all"
_EARLIEST_OFFSET = _dt.timedelta(hours=14)
_LATEST_OFFSET = _dt.timedelta(hours=12)


def _wall(value) -> _dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None, minute=0, second=0, microsecond=0)
    return _dt.datetime.strptime(str(value), "%Y%m%d%H")


def _hour_text(value) -> str | None:
    wall = _wall(value)
    return None if wall is None else wall.strftime("%Y%m%d%H")


def month_index(year, month) -> Column:
    """``year * 12 + month``: a partition filter on the (year, month) columns."""
    return F.col(year) * 12 + F.col(month) if isinstance(year, str) else year * 12 + month


def filter_activity(
    df: DataFrame,
    registry: DataFrame,
    start=None,
    end=None,
    station: str | None = None,
    vehicle: str | None = None,
    keep_zone: bool = False,
) -> DataFrame:
    """Rows of ``df`` between local hours ``start`` and ``end`` (inclusive,
    each in the row's system zone), matching the station and vehicle filters.

    Returns ``df``'s own columns, one row per input row; systems missing from
    the registry drop out.  If ``df`` carries local ``year``/``month``
    partition columns they are pruned too.
    """
    cols = df.columns
    start_wall, end_wall = _wall(start), _wall(end)
    if start_wall is not None:
        df = df.where(F.col("datetime") >= timeutil.instant(start_wall - _EARLIEST_OFFSET))
    if end_wall is not None:
        df = df.where(F.col("datetime") <= timeutil.instant(end_wall + _LATEST_OFFSET))
    if "year" in cols and "month" in cols:
        if start_wall is not None:
            df = df.where(month_index("year", "month") >= start_wall.year * 12 + start_wall.month)
        if end_wall is not None:
            df = df.where(month_index("year", "month") <= end_wall.year * 12 + end_wall.month)
    if station not in (None, ALL):
        df = df.where(F.col("station_id") == F.lit(station))
    if vehicle not in (None, ALL):
        df = df.where(F.col("vehicle_type_id") == F.lit(vehicle))
    df = with_zone(df, registry)
    if start_wall is not None:
        df = df.where(F.col("datetime") >= timeutil.parse_local_hour(F.lit(_hour_text(start_wall)), F.col("tz")))
    if end_wall is not None:
        df = df.where(F.col("datetime") <= timeutil.parse_local_hour(F.lit(_hour_text(end_wall)), F.col("tz")))
    return df.select(*cols, "tz") if keep_zone else df.select(*cols)


def _dimension(name: str, mode: str | None) -> Column:
    if mode is None:
        return F.lit(None).cast("string").alias(name)
    return F.col(name)


def activity(
    hourly: DataFrame,
    registry: DataFrame,
    start=None,
    end=None,
    freq: str = "h",
    station: str | None = None,
    vehicle: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Trips and returns per bucket (``h``, ``d``, ``m`` month, ``y``) and
    the requested dimensions, in time order per system.

    ``hourly`` holds hour rows (system, datetime, station_id, vehicle_type_id,
    trips, returns); coarse frequencies bucket them by local midnight.  A
    daily table can be passed instead for ``d``, ``m`` and ``y``.
    """
    timeutil.bucket(F.col("datetime"), F.col("tz"), freq)  # validates the letter
    rows = filter_activity(hourly, registry, start, end, station, vehicle, keep_zone=True)
    bucket = F.col("datetime") if freq == "h" else timeutil.bucket("datetime", "tz", freq)
    out = (
        rows.select(
            "system", bucket.alias("datetime"),
            _dimension("station_id", station), _dimension("vehicle_type_id", vehicle),
            "trips", "returns",
        )
        .groupBy("system", "datetime", "station_id", "vehicle_type_id")
        .agg(sum_long("trips"), sum_long("returns"))
    )
    return out.orderBy("system", "datetime", "station_id", "vehicle_type_id") if ordered else out


def activity_total(
    hourly: DataFrame,
    registry: DataFrame,
    start=None,
    end=None,
    station: str | None = None,
    vehicle: str | None = None,
) -> DataFrame:
    """One total per system and dimension group over the range, labelled
    with its first hour.  No rows give an empty result, never NULLs."""
    rows = filter_activity(hourly, registry, start, end, station, vehicle)
    return (
        rows.select(
            "system", "datetime",
            _dimension("station_id", station), _dimension("vehicle_type_id", vehicle),
            "trips", "returns",
        )
        .groupBy("system", "station_id", "vehicle_type_id")
        .agg(F.min("datetime").alias("datetime"), sum_long("trips"), sum_long("returns"))
        .select("system", "datetime", "station_id", "vehicle_type_id", "trips", "returns")
    )


def period_range(t1, freq: str) -> tuple[_dt.datetime, _dt.datetime]:
    """First and last hour of the period of ``freq`` containing ``t1``."""
    t1 = _wall(t1)
    if freq == "h":
        return t1, t1
    if freq == "d":
        day = t1.replace(hour=0)
        return day, day.replace(hour=23)
    if freq == "m":
        first = t1.replace(day=1, hour=0)
        nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        return first, (nxt - _dt.timedelta(days=1)).replace(hour=23)
    if freq == "y":
        return t1.replace(month=1, day=1, hour=0), t1.replace(month=12, day=31, hour=23)
    raise ValueError(f"unknown frequency {freq!r}")


def period_bounds(t1, t2=None, freq: str = "h") -> tuple[str, str]:
    """Local hour bounds for a query: with no end, the whole hour, day,
    month or year containing ``t1``; reversed bounds are swapped; minutes
    and zones of the inputs are ignored."""
    a, b = (_wall(t1), _wall(t2)) if t2 is not None else period_range(t1, freq)
    if b < a:
        a, b = b, a
    return a.strftime("%Y%m%d%H"), b.strftime("%Y%m%d%H")


def filter_period(df: DataFrame, registry: DataFrame, t1, t2=None, freq: str = "h") -> DataFrame:
    """:func:`filter_activity` over the bounds of :func:`period_bounds`."""
    start, end = period_bounds(t1, t2, freq)
    return filter_activity(df, registry, start, end)


def activity_around(df: DataFrame, registry: DataFrame, moment) -> DataFrame:
    """Trips and returns per system and feed in the whole local hour, day, month
    and year that hold ``moment``, a wall-clock time in every system's own zone.

    ``datetime`` is the instant at which the period starts. A period without rows
    gives no row.
    """
    found = []
    for freq in timeutil.FREQ_UNITS:
        start, _ = period_bounds(moment, None, freq)
        rows = filter_period(df, registry, moment, None, freq).groupBy("system", "feed").agg(sum_long("trips"), sum_long("returns"))
        found.append(with_zone(rows, registry).select(
            "system", "feed", F.lit(freq).alias("frequency"), timeutil.parse_local_hour(F.lit(start), "tz").alias("datetime"), "trips", "returns"))
    return reduce(DataFrame.unionByName, found)
