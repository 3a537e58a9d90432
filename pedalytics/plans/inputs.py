"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.session import prepare
from pedalytics.sources.registry import read_registry
from pedalytics.sources.tables import read_table, table_path

HOURLY_COLUMNS = ["system", "datetime", "station_id", "vehicle_type_id", "trips", "returns"]


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_registry(spark, table_path(data_dir, "bike_systems"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def history(spark: SparkSession, data_dir: str, feed: str | None = "station", more: list[str] | None = None) -> DataFrame:
    """The hourly table as stored in the legacy history: every row of the
    feed, repeated rows included (they add up), with ``more`` columns."""
    rows = table(spark, data_dir, "trip_history")
    if feed is not None:
        rows = rows.where(F.col("feed") == feed)
    return rows.select(*HOURLY_COLUMNS, *(more or []))
