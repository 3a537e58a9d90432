"""API usage jobs over the access log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pedalytics.operators import usage
from pedalytics.plans.inputs import table

USAGE_TIME = _dt.datetime(2024, 11, 4, 6, 0)


def _usage(spark, data_dir):
    return usage.attribute_requests(table(spark, data_dir, "api_requests"), table(spark, data_dir, "api_keys"))


def attribute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usage(spark, data_dir)


def key_usage(spark: SparkSession, data_dir: str, as_of: _dt.datetime = USAGE_TIME) -> DataFrame:
    return usage.key_usage(table(spark, data_dir, "api_keys"), _usage(spark, data_dir), as_of)


def recent_requests(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return usage.recent_requests(_usage(spark, data_dir), table(spark, data_dir, "api_keys"), limit)


def top_queried_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_queried_systems(table(spark, data_dir, "api_requests"), _usage(spark, data_dir))


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.endpoint_latency_percentiles(table(spark, data_dir, "api_requests"))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.period_bounds(table(spark, data_dir, "api_requests"))
