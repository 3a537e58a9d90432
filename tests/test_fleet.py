"""Vehicles' journeys, their use, and the published system table, with exact rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pedalytics.plans import feeds
from pedalytics.plans.inputs import table

T0 = dt.datetime(2024, 11, 2, 12, tzinfo=dt.timezone.utc)


def test_published_table_keeps_a_known_start(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = {r.system: r for r in feeds.publish_system_table(spark, folder, warehouse=str(tmp_path)).collect()}
    ranges = {r.system: r for r in table(spark, folder, "trip_history").groupBy("system").agg(F.min("datetime").alias("a"), F.max("datetime").alias("b")).collect()}
    polled = dict(map(tuple, table(spark, folder, "poll_results").where("ok").groupBy("system").agg(F.max("polled_at")).collect()))
    urls = {r.system: r.url for r in feeds.resolve_system_urls(spark, folder).collect()}
    assert first.keys() == {r.name for r in table(spark, folder, "bike_systems").collect()}
    for name, row in first.items():
        known = ranges.get(name)
        assert (row.tracking_start, row.tracking_end) == ((known.a, known.b) if known else (None, None))
        assert (row.latest_update, row.url) == (polled.get(name), urls.get(name))
    published = spark.createDataFrame(list(first.values())).withColumn("tracking_start", F.lit("2000-01-01").cast("timestamp"))
    published.write.parquet(f"{tmp_path}/dimensions/published_systems/version=2")
    again = feeds.publish_system_table(spark, folder, warehouse=str(tmp_path)).collect()
    assert {r.tracking_start.year for r in again} == {2000} and {r.system: r.tracking_end for r in again} == {k: r.tracking_end for k, r in first.items()}
