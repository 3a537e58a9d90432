"""Activity queries on the hourly history, one per frequency and mode."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import activity as act
from pedalytics.plans.inputs import history, registry, table


def activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-feed trips and returns per system and stored hour."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="h")


def activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-feed trips and returns per system and local calendar day."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="d")


def activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-feed trips and returns per system and local calendar month."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="m")


def activity_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-feed trips and returns per system and local calendar year."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="y")


def activity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station-feed total per system, labelled with its first hour."""
    return act.activity_total(history(spark, data_dir), registry(spark, data_dir))


def activity_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station-feed activity with every station grouped separately."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="d", station=act.ALL)


def activity_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly station-feed activity per vehicle type."""
    return act.activity(history(spark, data_dir), registry(spark, data_dir), freq="m", vehicle=act.ALL)


def activity_by_station_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station-feed activity with both dimensions grouped."""
    return act.activity(
        history(spark, data_dir), registry(spark, data_dir), freq="h", station=act.ALL, vehicle=act.ALL
    )


def single_station_activity(
    spark: SparkSession, data_dir: str, system: str = "metro_hub", station: str = "000001"
) -> DataFrame:
    """Hourly activity of one station of one system (exact ID match)."""
    rows = history(spark, data_dir).where(F.col("system") == system)
    return act.activity(rows, registry(spark, data_dir), freq="h", station=station)


def free_bike_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-floating trips and returns per system and local day."""
    return act.activity(history(spark, data_dir, feed="free_bike"), registry(spark, data_dir), freq="d")


def activity_range_filter(
    spark: SparkSession, data_dir: str, feed: str = "station", start: str = "2024010100", end: str = "2024063023"
) -> DataFrame:
    """History rows of one feed inside a local hour range, both ends included,
    returned unchanged."""
    rows = table(spark, data_dir, "trip_history").where(F.col("feed") == feed)
    return act.filter_activity(rows, registry(spark, data_dir), start, end)


def activity_on_date(
    spark: SparkSession, data_dir: str, moment: _dt.datetime = _dt.datetime(2024, 2, 29, 17)
) -> DataFrame:
    """How busy each system was in the hour, day, month and year around a moment."""
    return act.activity_around(history(spark, data_dir, None, ["feed"]), registry(spark, data_dir), moment)
