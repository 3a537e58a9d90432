"""Jobs over the landed feed documents and the registry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions import timeutil
from pedalytics.operators import dimensions as dim
from pedalytics.operators import feeds
from pedalytics.operators.common import with_zone
from pedalytics.operators.fleet import journeys
from pedalytics.plans.inputs import registry, table
from pedalytics.sources import store

SNAPSHOT_COLUMNS = ["system", "fetched_at", "datetime", "station_id", "vehicle_type_id",
                    "num_bikes_available", "is_renting"]
DOCKLESS_COLUMNS = ["system", "fetched_at", "datetime", "station_id", "vehicle_type_id", "lat", "lon",
                    "num_bikes_available", "is_renting"]


def _base(spark: SparkSession, data_dir: str, warehouse: str | None) -> str:
    return warehouse or store.default_warehouse(spark, data_dir)


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated registry with default feed flags filled."""
    return registry(spark, data_dir)


def tracked_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked (system, feed) pairs."""
    return feeds.tracked_feeds(registry(spark, data_dir))


def resolve_system_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each system's working discovery URL and where it came from."""
    return feeds.resolve_system_urls(
        registry(spark, data_dir), table(spark, data_dir, "feed_docs"), table(spark, data_dir, "system_catalog")
    )


def discover_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed URLs from each system's latest discovery document."""
    return feeds.discover_feeds(table(spark, data_dir, "feed_docs"))


def parse_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feeds.parse_station_information(table(spark, data_dir, "feed_docs"))
    return rows.select("system", "fetched_at", "station_id", "name", "lat", "lon")


def parse_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feeds.parse_vehicle_types(table(spark, data_dir, "feed_docs"))
    return rows.select("system", "fetched_at", "vehicle_type_id", "form_factor", "propulsion_type")


def parse_system_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_system_information(table(spark, data_dir, "feed_docs"))


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable landed documents with the reason, for inspection and replay."""
    return feeds.rejected_documents(table(spark, data_dir, "feed_docs"))


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every landed status fetch."""
    return feeds.poll_outcomes(table(spark, data_dir, "feed_docs"), registry(spark, data_dir))


def _ingest(spark, data_dir, warehouse, parse, feed, name, columns):
    """Append what the documents not yet logged hold.

    All rows of a run carry its batch number, and the documents are logged
    last. A run that stopped before that is repeated under the same number,
    which replaces what it had written.  Only the readings have partitions by
    system; those of outcomes and failures would hold a few rows each.
    """
    reg = registry(spark, data_dir)
    docs = table(spark, data_dir, "feed_docs").where(F.col("feed_name").isin(*_names(feed)))
    base = _base(spark, data_dir, warehouse)
    log = os.path.join(base, "raw", f"{name}_documents")
    keys = ["system", "feed_name", "fetched_at"]
    known = store.read_or_empty(spark, log, "system string, feed_name string, fetched_at timestamp, batch int")
    batch = (known.agg(F.max("batch")).first()[0] or 0) + 1
    new = docs.join(known.select(*keys), keys, "left_anti")
    root = os.path.join(base, "raw", name)
    rows = parse(feeds.only_tracked(new, reg)).select(*columns).withColumn("fetch_date", F.to_date("fetched_at"))
    store.append_rows(rows, root, ["system", "fetch_date"], batch)
    outcomes = feeds.poll_outcomes(new, reg).withColumn("fetch_date", F.to_date("polled_at"))
    store.append_rows(outcomes, os.path.join(base, "raw", "poll_outcomes"), ["feed", "fetch_date"], batch)
    failed = feeds.failed_status_documents(new).withColumn("fetch_date", F.to_date("fetched_at"))
    store.append_rows(failed, os.path.join(base, "quarantine"), ["feed_name", "fetch_date"], batch)
    store.append_rows(new.select(*keys).distinct(), log, [], batch)
    days = docs.select("system", F.to_date("fetched_at").alias("fetch_date")).distinct()
    return store.read_or_empty(spark, root, rows.schema).join(days, ["system", "fetch_date"], "left_semi").select(*columns)


def _names(feed: str) -> list[str]:
    return [k for k, v in feeds.fj.STATUS_FEEDS.items() if v == feed]


def ingest_station_status(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Station snapshot rows from tracked systems' station_status documents,
    appended to the raw station log with one outcome per fetch and failed
    documents quarantined."""
    return _ingest(spark, data_dir, warehouse, feeds.parse_station_status, "station", "station_snapshots",
                   SNAPSHOT_COLUMNS)


def ingest_free_bike_status(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Dockless snapshot rows from tracked systems' free-bike documents."""
    return _ingest(spark, data_dir, warehouse, feeds.parse_free_bike_status, "free_bike", "dockless_snapshots",
                   DOCKLESS_COLUMNS)


def approx_distinct_vehicles_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicle IDs per system and local day (HyperLogLog++)."""
    reg = registry(spark, data_dir)
    docs = feeds.only_tracked(table(spark, data_dir, "feed_docs"), reg)
    seen = with_zone(feeds.vehicle_sightings(docs), reg)
    return seen.groupBy("system", timeutil.day_start("datetime", "tz").alias("datetime")).agg(
        F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("vehicles")
    )


def refresh_vehicle_types(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each system's current vehicle types, written as a new table version."""
    types = dim.refresh_vehicle_types(table(spark, data_dir, "feed_docs"))
    base = os.path.join(_base(spark, data_dir, warehouse), "dimensions")
    version = store.write_dimension(types, base, "vehicle_types")
    return store.read_dimension(spark, base, "vehicle_types", version)


def list_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.list_vehicle_types(dim.refresh_vehicle_types(table(spark, data_dir, "feed_docs")))


def refresh_stations(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The station table refreshed from the latest documents, written as a
    new version (the previous one stays readable)."""
    stations = dim.refresh_stations(table(spark, data_dir, "station_list"), table(spark, data_dir, "feed_docs"))
    base = os.path.join(_base(spark, data_dir, warehouse), "dimensions")
    version = store.write_dimension(stations, base, "stations")
    return store.read_dimension(spark, base, "stations", version)


def list_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.list_systems(registry(spark, data_dir))


def list_stations(spark: SparkSession, data_dir: str, system: str = "metro_hub") -> DataFrame:
    return dim.list_stations(table(spark, data_dir, "station_list"), system)


def publish_system_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The full system table that clients read first: registry entry, working
    URL, data range and latest update, written as a new version.

    A ``tracking_start`` that an earlier version published stays.
    """
    reg, base = registry(spark, data_dir), os.path.join(_base(spark, data_dir, warehouse), "dimensions")
    start = "system string, tracking_start timestamp"
    published = store.read_or_empty(spark, os.path.join(base, "published_systems"), f"{start}, version int")
    last = published.agg(F.max("version")).first()[0] or 0
    none = F.lit(None).cast("timestamp")
    earlier = published.where(F.col("version") == last).select("system", "tracking_start", none.alias("tracking_end"), none.alias("latest_update"))
    state = dim.updated_systems(reg, earlier, table(spark, data_dir, "trip_history"), table(spark, data_dir, "poll_results"))
    urls = resolve_system_urls(spark, data_dir).select("system", "url")
    systems = reg.withColumnRenamed("name", "system").drop("url").join(urls, "system", "left").join(state, "system", "left").select(
        "system", "url", "gbfs_system_id", "tz", "brand", "city", "province", "country", "tracking", "track_stations", "track_free_bikes",
        "tracking_start", "tracking_end", "latest_update")
    version = store.write_dimension(systems, base, "published_systems")
    return store.read_dimension(spark, base, "published_systems", version)


def free_bike_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, time and distance of every move of a free-floating vehicle."""
    return journeys(feeds.only_tracked(table(spark, data_dir, "feed_docs"), registry(spark, data_dir)))


def system_table_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every registered system with its tracked data range, written whole
    (no backup) as the system table."""
    hist = table(spark, data_dir, "trip_history").select("system", "datetime")
    systems = dim.system_table(registry(spark, data_dir), hist)
    base = _base(spark, data_dir, warehouse)
    store.write_table(systems, base, "systems")
    return spark.read.parquet(os.path.join(base, "systems"))
