"""The system registry: one row per bikeshare system, with its zone and
feed-tracking flags."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.schemas import BIKE_SYSTEMS

REGISTRY_COLUMNS = [f.name for f in BIKE_SYSTEMS.fields]


def known_zones(spark: SparkSession) -> DataFrame:
    """IANA zone names accepted by the time functions; a few hundred rows."""
    zones = sorted(zoneinfo.available_timezones() | {"UTC"})
    return spark.createDataFrame([(z,) for z in zones], "tz string")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load the registry from Parquet or from a JSON array file.

    The schema is fixed.  ``track_stations`` and ``track_free_bikes`` default
    to true when unset; ``tracking`` is kept as given.  Rows whose ``tz`` is
    not a known zone are rejected (see :func:`rejected_registry_rows`), since
    every local-time bucket depends on it.
    """
    raw = _read_raw(spark, path)
    filled = raw.select(
        *[c for c in REGISTRY_COLUMNS if c not in ("track_stations", "track_free_bikes")],
        F.coalesce(F.col("track_stations"), F.lit(True)).alias("track_stations"),
        F.coalesce(F.col("track_free_bikes"), F.lit(True)).alias("track_free_bikes"),
    ).select(*REGISTRY_COLUMNS)
    return filled.join(F.broadcast(known_zones(spark)), "tz", "left_semi").select(*REGISTRY_COLUMNS)


def rejected_registry_rows(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows with an unknown time zone, kept for inspection."""
    return _read_raw(spark, path).join(F.broadcast(known_zones(spark)), "tz", "left_anti")


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".json"):
        return spark.read.schema(BIKE_SYSTEMS).option("multiLine", True).json(path)
    return spark.read.schema(BIKE_SYSTEMS).parquet(path)
