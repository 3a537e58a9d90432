"""Dashboard jobs on the hourly history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import activity as act
from pedalytics.operators import forecast, insights, stations, usage_groups
from pedalytics.plans.inputs import history, registry, table
from pedalytics.sources import store

DASHBOARD_TIME = _dt.datetime(2024, 11, 4, 0, 0)


def all_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = table(spark, data_dir, "trip_history").select("system", "feed", "datetime", "trips", "returns")
    return insights.all_time_stats(hist, registry(spark, data_dir))


def station_subset_series(
    spark: SparkSession, data_dir: str, system: str = "metro_hub",
    stations: tuple[str, ...] = ("000001", "000002", "000003"),
) -> DataFrame:
    return insights.station_subset_series(history(spark, data_dir), registry(spark, data_dir), system, list(stations))


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = act.activity(history(spark, data_dir), registry(spark, data_dir), freq="h", ordered=False)
    return insights.period_stats(hourly)


def recent_hourly_series(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DASHBOARD_TIME) -> DataFrame:
    return insights.recent_hourly_series(history(spark, data_dir), registry(spark, data_dir), as_of)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.station_map(history(spark, data_dir), table(spark, data_dir, "station_list"))


def top_stations(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return insights.top_stations(history(spark, data_dir), table(spark, data_dir, "station_list"), k)


def selected_stations_page(
    spark: SparkSession, data_dir: str, chosen: DataFrame | None = None,
    start: str = "2024102400", end: str = "2024103123",
) -> DataFrame:
    """Ranking and map markers of the chosen stations, by default all active
    ones, between two local hours."""
    chosen = table(spark, data_dir, "station_list").where("active") if chosen is None else chosen
    rows = act.filter_activity(history(spark, data_dir), registry(spark, data_dir), start, end)
    return stations.selected_stations_page(rows, chosen)


def forecast_daily_trips(
    spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2024, 10, 1), days: int = 31
) -> DataFrame:
    """Each system's daily trips of a month, next to a forecast from the time before."""
    return forecast.forecast_daily_trips(history(spark, data_dir), registry(spark, data_dir), first, days)


def station_usage_groups(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stations in groups by the hours at which vehicles leave and reach them on
    working days, to tell homes from workplaces and leisure spots."""
    base = warehouse or store.default_warehouse(spark, data_dir)
    profiles = usage_groups.station_profiles(history(spark, data_dir), registry(spark, data_dir))
    version = store.write_dimension(profiles, base, "station_profiles")
    return usage_groups.usage_groups(store.read_dimension(spark, base, "station_profiles", version))


def system_period_overview(
    spark: SparkSession, data_dir: str, start: str = "2024100100", end: str = "2024103123"
) -> DataFrame:
    reg = registry(spark, data_dir)
    rows = act.filter_activity(history(spark, data_dir), reg, start, end)
    return insights.period_overview(rows, reg, table(spark, data_dir, "station_list"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-row hourly trips
    per system, with the exact row count."""
    rows = history(spark, data_dir)
    return rows.groupBy("system").agg(
        F.count("*").cast("long").alias("rows"),
        F.percentile_approx("trips", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select(
        "system", "rows",
        F.col("_p")[0].cast("long").alias("p50"), F.col("_p")[1].cast("long").alias("p90"),
        F.col("_p")[2].cast("long").alias("p99"),
    )
