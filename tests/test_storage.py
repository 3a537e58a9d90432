"""Storage steps: partition-scoped overwrites, idempotent reruns, versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from pedalytics.plans import feeds
from pedalytics.plans.inputs import registry
from pedalytics.schemas import ACTIVITY
from pedalytics.sources import store


def totals(df):
    row = df.agg(F.sum("trips"), F.sum("returns"), F.count("*")).first()
    return tuple(row)


def test_write_replaces_only_touched_partitions(spark, tmp_path):
    reg = registry(spark, data_dir("sf0.001"))
    root = str(tmp_path / "hourly")
    system = reg.first()["name"]
    rows = [(system, dt.datetime(2024, 1, 15, 12), "a", "b", 1, 0), (system, dt.datetime(2024, 3, 15, 12), "a", "b", 2, 0)]
    store.write_activity(spark.createDataFrame(rows, ACTIVITY), reg, root, "station")
    store.write_activity(spark.createDataFrame([(system, dt.datetime(2024, 3, 15, 13), "a", "b", 5, 0)], ACTIVITY),
                         reg, root, "station")
    stored = {(r.month, r.trips) for r in store.read_activity(spark, root).collect()}
    assert stored == {(1, 1), (3, 5)}


def test_days_of_whole_feeds_are_rebuilt_in_one_file_a_month(spark, tmp_path):
    reg = registry(spark, data_dir("sf0.001"))
    hourly, daily = str(tmp_path / "hourly"), str(tmp_path / "daily")
    system = reg.first()["name"]
    rows = [(system, dt.datetime(2024, month, 15, hour), str(station), "b", 1, 2)
            for month in (1, 3) for hour in (15, 16) for station in range(50)]
    for feed in ("station", "free_bike"):
        store.write_activity(spark.createDataFrame(rows, ACTIVITY), reg, hourly, feed)
    store.rebuild_daily(spark, reg, hourly, daily, spark.createDataFrame([(system, "station")], "system string, feed string"))
    stored = store.read_activity(spark, daily).collect()
    assert {(r.feed, r.month, r.station_id, r.trips, r.returns) for r in stored} == {
        ("station", month, str(station), 2, 4) for month in (1, 3) for station in range(50)}
    assert len(stored) == 100 and len(list((tmp_path / "daily").rglob("*.parquet"))) == 2


def test_dimension_versions_stay_readable(spark, tmp_path):
    root = str(tmp_path)
    v1 = store.write_dimension(spark.createDataFrame([("a",)], "x string"), root, "things")
    v2 = store.write_dimension(spark.createDataFrame([("b",)], "x string"), root, "things")
    assert (v1, v2) == (1, 2)
    assert [r.x for r in store.read_dimension(spark, root, "things").collect()] == ["b"]
    assert [r.x for r in store.read_dimension(spark, root, "things", 1).collect()] == ["a"]


def copied(spark, folder, **tables):
    """A data folder with the given tables and the registry and history of the smallest data."""
    source = data_dir("sf0.001")
    for name in ("bike_systems", "trip_history"):
        tables.setdefault(name, spark.read.parquet(f"{source}/{name}.parquet"))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_ingest_appends_new_documents_only(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/feed_docs.parquet")
    first = docs.where(F.minute("fetched_at") < 30)
    part, whole = copied(spark, tmp_path / "part", feed_docs=first), copied(spark, tmp_path / "whole", feed_docs=docs)
    grown = str(tmp_path / "grown")
    feeds.ingest_station_status(spark, part, warehouse=grown)
    expected = feeds.ingest_station_status(spark, whole, warehouse=str(tmp_path / "once")).count()
    assert [feeds.ingest_station_status(spark, whole, warehouse=grown).count() for _ in range(2)] == [expected, expected]


def test_appended_partitions_have_one_file_each(spark, tmp_path):
    rows = spark.range(0, 800, numPartitions=8).selectExpr("id", "id % 4 AS part")
    store.append_rows(rows, str(tmp_path / "log"), ["part"], 1)
    assert len(list((tmp_path / "log").rglob("*.parquet"))) == 4
    assert spark.read.parquet(str(tmp_path / "log")).count() == 800


def test_files_of_the_change_logs_do_not_grow_with_the_systems(spark, tmp_path):
    names = [f"s{i}" for i in range(6)]
    reg = spark.createDataFrame([(name, "UTC") for name in names], "name string, tz string")
    old = [(name, "station", dt.datetime(2024, month, 15, 12), "a", "b", 1, 0) for name in names for month in (1, 2)]
    new = [(name, "station", dt.datetime(2024, 2, 15, 12), "a", "b", 2, 1) for name in names]
    schema = "system string, feed string, datetime timestamp, station_id string, vehicle_type_id string, trips bigint, returns bigint"
    store.start_changes(spark, reg, str(tmp_path), spark.createDataFrame(old, schema))
    store.add_changes(spark, reg, str(tmp_path), spark.createDataFrame(new, schema), 1)
    assert [len(list((tmp_path / log).rglob("*.parquet"))) for log in ("base", "changes", "hourly")] == [2, 1, 12]
    stored = store.read_activity(spark, str(tmp_path / "hourly")).groupBy("month").agg(F.sum("trips"), F.sum("returns"))
    assert sorted(map(tuple, stored.collect())) == [(1, 6, 0), (2, 18, 6)]


def test_outcomes_and_failures_of_all_systems_share_files(spark, tmp_path):
    feeds.ingest_station_status(spark, data_dir("sf0.01"), warehouse=str(tmp_path))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/feed_docs.parquet").where("feed_name = 'station_status'")
    outcomes = tmp_path / "raw" / "poll_outcomes"
    assert docs.select("system").distinct().count() > 1
    assert len(list(outcomes.rglob("*.parquet"))) == docs.select(F.to_date("fetched_at")).distinct().count()
    assert spark.read.parquet(str(outcomes)).count() == docs.count()
