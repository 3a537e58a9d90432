"""Dashboard figures: all-time totals, subset series, peaks, sparklines,
station rankings and map data, composed on the activity tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators.common import sum_long, with_zone


def all_time_stats(hourly_all_feeds: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered system with data: tracking range over both feeds,
    station-feed totals, distinct local years, whole days tracked and the
    average trips per day (half to even; 0 when no whole day)."""
    rows = with_zone(hourly_all_feeds, registry)
    station = F.col("feed") == "station"
    stats = rows.groupBy("system").agg(
        F.min("datetime").alias("tracking_start"),
        F.max("datetime").alias("tracking_end"),
        F.coalesce(F.sum(F.when(station, F.col("trips"))), F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce(F.sum(F.when(station, F.col("returns"))), F.lit(0)).cast("long").alias("total_returns"),
        F.count_distinct(F.when(station, timeutil.local_year("datetime", "tz"))).cast("long").alias("years"),
    )
    days = F.floor((F.unix_seconds("tracking_end") - F.unix_seconds("tracking_start")) / 86400).cast("long")
    stats = stats.withColumn("days_tracked", days)
    avg = F.when(F.col("days_tracked") > 0, F.bround(F.col("total_trips") / F.col("days_tracked"), 0)).otherwise(0)
    return stats.withColumn("avg_daily_trips", avg.cast("long"))


def station_subset_series(
    hourly: DataFrame, registry: DataFrame, system: str, station_ids: list[str], freq: str = "d"
) -> DataFrame:
    """One combined series for a set of stations of one system (all
    stations when the set is empty), per local day by default."""
    rows = hourly.where(F.col("system") == system)
    if station_ids:
        rows = rows.where(F.col("station_id").isin(*station_ids))
    rows = with_zone(rows, registry)
    return rows.groupBy("system", timeutil.bucket("datetime", "tz", freq).alias("datetime")).agg(
        sum_long("trips"), sum_long("returns")
    )


def period_stats(series: DataFrame) -> DataFrame:
    """Per system: total trips and returns and the busiest single bucket."""
    return series.groupBy("system").agg(
        F.sum("trips").cast("long").alias("total_trips"),
        F.sum("returns").cast("long").alias("total_returns"),
        F.max("trips").cast("long").alias("peak_trips"),
    )


def recent_hourly_series(hourly: DataFrame, registry: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Hourly trips of every tracked system from 23:00 local ``days`` days
    before today to 23:00 local today, ``today`` being the local date of
    ``as_of`` in each system's zone."""
    tracked = registry.where(F.col("tracking") == F.lit(True))
    # cheap literal bounds first (pushed into the scan), exact per-zone ones after
    lo = as_of.replace(tzinfo=None) - _dt.timedelta(days=days + 2)
    hi = as_of.replace(tzinfo=None) + _dt.timedelta(days=2)
    rows = hourly.where(F.col("datetime").between(timeutil.instant(lo), timeutil.instant(hi)))
    rows = with_zone(rows, tracked)
    today = F.to_date(timeutil.local_wall(timeutil.instant(as_of), F.col("tz")))
    t2 = timeutil.local_to_instant(F.to_timestamp(today) + F.expr("INTERVAL 23 HOURS"), F.col("tz"))
    t1 = timeutil.local_to_instant(F.to_timestamp(F.date_sub(today, days)) + F.expr("INTERVAL 23 HOURS"), F.col("tz"))
    return rows.where(F.col("datetime").between(t1, t2)).groupBy("system", "datetime").agg(sum_long("trips"))


def station_totals(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("system", "station_id").agg(sum_long("trips"), sum_long("returns"))


def station_map(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Per located station with trips: totals, name and position, marker
    size ``8 + 32 * trips / max trips`` and the system's mean position."""
    listed = stations.select("system", "station_id", "name", "lat", "lon")
    located = station_totals(hourly).join(listed, ["system", "station_id"], "inner").where(
        F.col("lat").isNotNull() & (F.col("trips") > 0)
    )
    per_system = located.groupBy("system").agg(
        F.max("trips").alias("_max"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    )
    return located.join(per_system, "system", "inner").select(
        "system", "station_id", "name", "lat", "lon", "trips", "returns",
        (F.lit(8.0) + F.lit(32.0) * F.col("trips") / F.col("_max")).alias("size"),
        "center_lat", "center_lon",
    )


def top_stations(hourly: DataFrame, stations: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` stations with most trips per system (ties by station_id),
    with returns and a label: the stored name, or the ID if unlisted."""
    totals = station_totals(hourly).where(F.col("station_id").isNotNull() & (F.col("trips") > 0))
    order = Window.partitionBy("system").orderBy(F.col("trips").desc(), F.col("station_id"))
    # rank filters become a per-partition top-k before the shuffle
    top = totals.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    names = stations.select("system", "station_id", "name", F.lit(True).alias("_listed"))
    return top.join(names, ["system", "station_id"], "left").select(
        "system", "rank", "station_id",
        F.when(F.col("_listed"), F.col("name")).otherwise(F.col("station_id")).alias("label"),
        "trips", "returns",
    )


def period_overview(hourly_in_range: DataFrame, registry: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered system with rows: totals, busiest hour, busiest
    station and the number of active stored stations."""
    registered = hourly_in_range.join(registry.select(F.col("name").alias("system")), "system", "left_semi")
    per_hour = registered.groupBy("system", "datetime").agg(sum_long("trips"), sum_long("returns"))
    totals = period_stats(per_hour)
    best = top_stations(registered, stations, k=1).select("system", F.col("station_id").alias("top_station"))
    active = stations.where(F.col("active") == F.lit(True)).groupBy("system").agg(
        F.count("*").alias("active_stations")
    )
    return totals.join(best, "system", "left").join(active, "system", "left").select(
        "system", "total_trips", "total_returns", "peak_trips", "top_station",
        F.coalesce("active_stations", F.lit(0)).cast("long").alias("active_stations"),
    )
