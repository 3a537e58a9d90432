"""Feed-health and system-status jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import health
from pedalytics.plans.inputs import registry, table

REPORT_TIME = _dt.datetime(2024, 11, 4, 0, 0)


def feed_failure_alerts(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """FAILURE and RECOVERED events from the poll outcomes."""
    return health.feed_failure_alerts(table(spark, data_dir, "poll_results"), threshold)


def backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """BACKLOG and RECOVERED events from the buffer-cap counts."""
    return health.backlog_alerts(table(spark, data_dir, "poll_results"))


def feed_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.feed_reliability_daily(table(spark, data_dir, "poll_results"), registry(spark, data_dir))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = table(spark, data_dir, "trip_history").select("system", "feed", "datetime", "trips", "returns")
    return health.feed_summary(hist)


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.station_counts(table(spark, data_dir, "station_list"))


def system_freshness(spark: SparkSession, data_dir: str, as_of: _dt.datetime = REPORT_TIME) -> DataFrame:
    return health.system_freshness(registry(spark, data_dir), table(spark, data_dir, "poll_results"), as_of)


def system_report(spark: SparkSession, data_dir: str, as_of: _dt.datetime = REPORT_TIME) -> DataFrame:
    hist = table(spark, data_dir, "trip_history").select("system", "feed", "datetime", "trips", "returns")
    reg = registry(spark, data_dir)
    hist = hist.join(reg.select(F.col("name").alias("system")), "system", "left_semi")
    return health.system_report(
        reg, table(spark, data_dir, "poll_results"), hist, table(spark, data_dir, "station_list"), as_of
    )
