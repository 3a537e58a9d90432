"""Landed feed documents to snapshots, outcomes and dimensions.

The input is the landed-document table: one row per fetch with ``system,
feed_name, fetched_at, http_status, error, payload``.  Each document is
parsed with a fixed schema (``from_json``), exploded with ``posexplode`` so
positions within the document are kept, and reduced with ordinary
aggregates.  Document-wide defaults ("no record has this field") are
computed on the array before exploding.  A bad document only affects its own
rows, so one system's failures never stop the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions import feedjson as fj
from pedalytics.operators.common import bounded_broadcast

DOC_COLUMNS = ["system", "feed_name", "fetched_at", "http_status", "error", "payload"]


# --- registry gating -------------------------------------------------------

def tracked_feeds(registry: DataFrame) -> DataFrame:
    """(system, feed) pairs that are tracked: ``tracking`` true and the
    feed's flag not false (an unset flag means true)."""
    tracked = registry.where(F.col("tracking") == F.lit(True))
    pairs = tracked.select(
        F.col("name").alias("system"),
        F.array(
            F.when(F.coalesce("track_stations", F.lit(True)), F.lit("station")),
            F.when(F.coalesce("track_free_bikes", F.lit(True)), F.lit("free_bike")),
        ).alias("_feeds"),
    )
    return pairs.select("system", F.explode("_feeds").alias("feed")).where(F.col("feed").isNotNull())


def _feed_of(feed_name: Column) -> Column:
    mapping = F.create_map(*[x for k, v in fj.STATUS_FEEDS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[feed_name]


def only_tracked(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Documents of tracked (system, feed) pairs; others are skipped."""
    pairs = bounded_broadcast(tracked_feeds(registry))
    return docs.withColumn("feed", _feed_of(F.col("feed_name"))).join(pairs, ["system", "feed"], "left_semi")


# --- document health -------------------------------------------------------

def rejection_reason(docs: DataFrame) -> Column:
    """Why a landed document cannot be used, or NULL if it can: the first of
    timeout, http, empty, not_json, not_object that applies."""
    probe = fj.parse(F.col("payload"), f"{fj.CORRUPT} string")
    return (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http"))
        .when(F.col("payload").isNull(), F.lit("empty"))
        # an object that repeats a field is no VARIANT, but can be read
        .when(F.try_parse_json(F.col("payload")).isNull() & ~fj.is_object(probe), F.lit("not_json"))
        .when(~fj.is_object(probe), F.lit("not_object"))
    )


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Every unusable document with its reason, all columns carried."""
    return docs.select(*DOC_COLUMNS, rejection_reason(docs).alias("reason")).where(F.col("reason").isNotNull())


def _status_array(feed_name: Column, parsed: Column) -> Column:
    bikes_first = F.coalesce(parsed["data"]["bikes"], parsed["data"]["vehicles"], parsed["bikes"], parsed["vehicles"])
    vehicles_first = F.coalesce(parsed["data"]["vehicles"], parsed["data"]["bikes"], parsed["vehicles"], parsed["bikes"])
    return F.when(feed_name == "vehicle_status", vehicles_first).otherwise(bikes_first)


def _failure_text(reason: Column) -> Column:
    return F.coalesce(
        F.when(F.length(F.col("error")) > 0, F.col("error")),
        F.when(F.col("http_status").isNotNull() & (F.col("http_status") != 200),
               F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))),
        reason,
    )


def _has_status_array() -> Column:
    """Whether a status document's payload is an object with its feed's array."""
    station = fj.parse(F.col("payload"), fj.STATION_STATUS)
    free = fj.parse(F.col("payload"), fj.FREE_BIKES)
    found = F.when(F.col("feed_name") == "station_status", fj.is_object(station) & station["data"]["stations"].isNotNull())
    return F.coalesce(found.otherwise(fj.is_object(free) & _status_array(F.col("feed_name"), free).isNotNull()), F.lit(False))


def failed_status_documents(docs: DataFrame) -> DataFrame:
    """Status documents that give no snapshot: the rejected ones and those without their feed's array."""
    reason = F.coalesce(rejection_reason(docs), F.when(~_has_status_array(), F.lit("no_feed_array")))
    return docs.withColumn("reason", reason).where("reason is not null")


def poll_outcomes(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """One outcome per landed status fetch: ok true, ok false with an error,
    or ok NULL for an untracked system or feed."""
    status = docs.where(F.col("feed_name").isin(*fj.STATUS_FEEDS))
    pairs = bounded_broadcast(tracked_feeds(registry).withColumn("_tracked", F.lit(True)))
    rows = status.withColumn("feed", _feed_of(F.col("feed_name"))).join(pairs, ["system", "feed"], "left")
    ok = (F.col("http_status") == 200) & F.col("payload").isNotNull() & _has_status_array()
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http error"))
        .when(F.col("payload").isNull(), F.lit("empty body"))
        .otherwise(F.lit("no usable feed data in body"))
    )
    return rows.select(
        "system", "feed", F.col("fetched_at").alias("polled_at"),
        F.when(F.col("_tracked"), ok).alias("ok"),
        F.when(F.col("_tracked") & ~ok, _failure_text(reason)).alias("error"),
    )


# --- status documents to snapshots ----------------------------------------

def _successful(docs: DataFrame, feed_names: list[str]) -> DataFrame:
    return docs.where(
        F.col("feed_name").isin(*feed_names) & (F.col("http_status") == 200) & F.col("payload").isNotNull()
    )


def parse_station_status(docs: DataFrame) -> DataFrame:
    """Station snapshot rows from station_status documents.

    One row per station and vehicle type with the type's count; a station
    without per-type counts gives one row with its total and type NULL, or
    ``""`` when no station of the document has per-type counts; an empty
    per-type array gives no row.  Within a document only the first row per
    (station_id, last_reported, vehicle_type_id) is kept.  ``datetime`` is
    the station's own ``last_updated`` if present, else the fetch time.
    """
    parsed = _successful(docs, ["station_status"]).select(
        "system", "fetched_at", F.monotonically_increasing_id().alias("_doc"),
        fj.parse(F.col("payload"), fj.STATION_STATUS).alias("j"),
    ).where(fj.is_object(F.col("j")) & F.col("j.data.stations").isNotNull())
    parsed = parsed.select(
        "system", "fetched_at", "_doc",
        F.exists("j.data.stations", lambda s: s["vehicle_types_available"].isNotNull()).alias("_typed"),
        F.posexplode("j.data.stations").alias("_spos", "s"),
    )
    per_type = F.when(
        F.col("s.vehicle_types_available").isNull(),
        F.array(F.struct(
            F.when(F.col("_typed"), F.lit(None).cast("string")).otherwise(F.lit("")).alias("vehicle_type_id"),
            F.col("s.num_bikes_available").alias("count"),
        )),
    ).otherwise(F.col("s.vehicle_types_available"))
    rows = parsed.select(
        "system", "fetched_at", "_doc", "_spos", "s", F.posexplode(per_type).alias("_tpos", "t")
    ).select(
        "system", "fetched_at", "_doc",
        F.col("s.station_id").alias("station_id"),
        F.col("s.last_reported").alias("_last_reported"),
        F.col("t.vehicle_type_id").alias("vehicle_type_id"),
        F.struct(
            F.col("_spos"), F.col("_tpos"),
            F.coalesce(fj.feed_time(F.col("s.last_updated")), F.col("fetched_at")).alias("datetime"),
            fj.number(F.col("t.count"), "bigint").alias("num_bikes_available"),
            fj.flag(F.col("s.is_renting")).alias("is_renting"),
        ).alias("_row"),
    )
    first = rows.groupBy("system", "fetched_at", "_doc", "station_id", "_last_reported", "vehicle_type_id").agg(
        F.min("_row").alias("_row")
    )
    return first.select(
        "system", "fetched_at", "_row.datetime", "station_id", "vehicle_type_id",
        "_row.num_bikes_available", "_row.is_renting",
    )


def _vehicles(docs: DataFrame) -> DataFrame:
    """Per successful free-bike document: its vehicles array and time."""
    parsed = _successful(docs, ["free_bike_status", "vehicle_status"]).select(
        "system", "fetched_at", "feed_name", F.monotonically_increasing_id().alias("_doc"),
        fj.parse(F.col("payload"), fj.FREE_BIKES).alias("j"),
    )
    return parsed.select(
        "system", "fetched_at", "_doc",
        F.coalesce(fj.feed_time(F.col("j.last_updated")), F.col("fetched_at")).alias("datetime"),
        F.transform(_status_array(F.col("feed_name"), F.col("j")), lambda x: x.withField(
            "lat", fj.number(x["lat"])).withField("lon", fj.number(x["lon"]))).alias("v"),
        fj.is_object(F.col("j")).alias("_object"),
    ).where(F.col("_object") & F.col("v").isNotNull()).drop("_object")


def parse_free_bike_status(docs: DataFrame) -> DataFrame:
    """Dockless snapshot rows: vehicles counted per document and distinct
    (station_id, vehicle_type_id, lat, lon), NULL matching NULL.

    Document defaults: station ``""`` if no vehicle has one; type ``""`` for
    all rows if the first vehicle has none; both coordinates 0 if no vehicle
    has a latitude or none has a longitude.  ``datetime`` is the envelope
    ``last_updated``, else the fetch time.  An empty list gives no rows.
    """
    docs_v = _vehicles(docs).select(
        "system", "fetched_at", "_doc", "datetime", "v",
        F.exists("v", lambda x: x["station_id"].isNotNull()).alias("_has_station"),
        F.get(F.col("v"), 0)["vehicle_type_id"].isNull().alias("_untyped"),
        (F.exists("v", lambda x: x["lat"].isNotNull()) & F.exists("v", lambda x: x["lon"].isNotNull())).alias("_located"),
    )
    rows = docs_v.select("system", "fetched_at", "_doc", "datetime", "_has_station", "_untyped", "_located",
                         F.explode("v").alias("x"))
    keyed = rows.select(
        "system", "fetched_at", "_doc", "datetime",
        F.when(F.col("_has_station"), F.col("x.station_id")).otherwise(F.lit("")).alias("station_id"),
        F.when(F.col("_untyped"), F.lit("")).otherwise(F.col("x.vehicle_type_id")).alias("vehicle_type_id"),
        F.when(F.col("_located"), F.col("x.lat")).otherwise(F.lit(0.0)).alias("lat"),
        F.when(F.col("_located"), F.col("x.lon")).otherwise(F.lit(0.0)).alias("lon"),
        F.coalesce(F.col("x.bike_id"), F.col("x.vehicle_id")).alias("_vehicle"),
    )
    return keyed.groupBy("system", "fetched_at", "_doc", "datetime", "station_id", "vehicle_type_id", "lat", "lon").agg(
        F.count("_vehicle").alias("num_bikes_available")
    ).select(
        "system", "fetched_at", "datetime", "station_id", "vehicle_type_id", "lat", "lon",
        "num_bikes_available", F.lit(True).alias("is_renting"),
    )


def vehicle_sightings(docs: DataFrame) -> DataFrame:
    """(system, datetime, fetched_at, vehicle_id, lat, lon) of every vehicle
    with an ID in the successful free-bike documents."""
    return (
        _vehicles(docs)
        .select("system", "datetime", "fetched_at", F.explode("v").alias("x"))
        .select("system", "datetime", "fetched_at", F.coalesce("x.bike_id", "x.vehicle_id").alias("vehicle_id"), "x.lat", "x.lon")
        .where(F.col("vehicle_id").isNotNull())
    )


# --- discovery and dimension documents ------------------------------------

def _latest(df: DataFrame, by: str = "system") -> DataFrame:
    """The row with the largest fetched_at per ``by`` (ties: any one)."""
    cols = [c for c in df.columns if c != by]
    latest = df.groupBy(by).agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_r"))
    return latest.select(by, "_r.*")


def discover_feeds(docs: DataFrame) -> DataFrame:
    """URLs of the six tracked feeds from each system's latest successful
    discovery document: ``data.en.feeds`` if ``data`` has ``en``, else a
    plain ``data.feeds`` list; the first entry of a name wins."""
    ok = _successful(docs, ["gbfs"]).where(F.json_object_keys("payload").isNotNull()).select("system", "fetched_at", "payload")
    latest = _latest(ok).select(
        "system", fj.parse(F.col("payload"), fj.DISCOVERY).alias("j"),
        F.array_contains(F.json_object_keys(F.get_json_object("payload", "$.data")), "en").alias("_en"),
    )
    feeds = F.when(F.col("_en"), F.col("j.data.en.feeds")).otherwise(F.col("j.data.feeds"))
    entries = latest.select("system", F.posexplode(feeds).alias("pos", "f")).where(
        F.col("f.name").isin(*fj.DISCOVERED_FEEDS)
    )
    return entries.groupBy("system", F.col("f.name").alias("feed_name")).agg(
        F.min_by(F.col("f.url"), F.col("pos")).alias("url")
    )


def resolve_system_urls(registry: DataFrame, docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each system's working discovery URL: its own when its latest
    discovery document has ``data``, else the first catalog entry (in file
    order) for its ``gbfs_system_id``, else NULL."""
    gbfs = docs.where(F.col("feed_name") == "gbfs").select("system", "fetched_at", "http_status", "payload")
    latest = _latest(gbfs).select(
        "system",
        ((F.col("http_status") == 200)
         & F.coalesce(F.array_contains(F.json_object_keys("payload"), "data"), F.lit(False))).alias("_has_data"),
    )
    first_listed = catalog.select(
        "system_id", "discovery_url",
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"),
    ).groupBy("system_id").agg(F.min_by("discovery_url", "_order").alias("catalog_url"))
    systems = registry.select(F.col("name").alias("system"), "url", "gbfs_system_id")
    joined = (
        systems.join(latest, "system", "left")
        .join(first_listed, systems["gbfs_system_id"] == first_listed["system_id"], "left")
    )
    own = F.coalesce(F.col("_has_data"), F.lit(False))
    return joined.select(
        "system",
        F.when(own, F.col("url")).otherwise(F.col("catalog_url")).alias("url"),
        F.when(own, F.lit("registry")).when(F.col("system_id").isNotNull(), F.lit("catalog")).alias("source"),
    )


def parse_station_information(docs: DataFrame) -> DataFrame:
    """One row per station entry of every successful station_information
    document (``data.stations``, or top-level ``stations``)."""
    parsed = _successful(docs, ["station_information"]).select(
        "system", "fetched_at", F.monotonically_increasing_id().alias("_doc"),
        fj.parse(F.col("payload"), fj.STATION_INFORMATION).alias("j"),
    ).where(fj.is_object(F.col("j")))
    stations = F.coalesce(F.col("j.data.stations"), F.col("j.stations"))
    return parsed.select("system", "fetched_at", "_doc", F.posexplode(stations).alias("pos", "s")).select(
        "system", "fetched_at", "_doc", "pos", "s.station_id", "s.name",
        fj.number(F.col("s.lat")).alias("lat"), fj.number(F.col("s.lon")).alias("lon"),
    )


def parse_vehicle_types(docs: DataFrame) -> DataFrame:
    """One row per entry of every successful vehicle_types document."""
    parsed = _successful(docs, ["vehicle_types"]).select(
        "system", "fetched_at", F.monotonically_increasing_id().alias("_doc"),
        fj.parse(F.col("payload"), fj.VEHICLE_TYPES).alias("j"),
    ).where(fj.is_object(F.col("j")) & F.col("j.data.vehicle_types").isNotNull())
    return parsed.select("system", "fetched_at", "_doc", F.inline("j.data.vehicle_types"))


def parse_system_information(docs: DataFrame) -> DataFrame:
    """The fields of each successful system_information document."""
    parsed = _successful(docs, ["system_information"]).select(
        "system", "fetched_at", fj.parse(F.col("payload"), fj.SYSTEM_INFORMATION).alias("j")
    ).where(fj.is_object(F.col("j")) & F.col("j.data").isNotNull())
    return parsed.select(
        "system", "fetched_at", "j.data.system_id", "j.data.name", "j.data.timezone",
        "j.data.language", "j.data.operator",
    )


_ENTRY_ARRAYS = {
    "station_information": (fj.STATION_INFORMATION, lambda j: F.coalesce(j["data"]["stations"], j["stations"])),
    "station_status": (fj.STATION_STATUS, lambda j: j["data"]["stations"]),
    "vehicle_types": (fj.VEHICLE_TYPES, lambda j: j["data"]["vehicle_types"]),
}


def latest_documents(docs: DataFrame, feed_name: str) -> DataFrame:
    """One document per system: its latest successful one of a feed, with
    HTTP 200 and a JSON object holding the feed's array (which may be empty).
    Of documents fetched at the same time, any one."""
    schema, array = _ENTRY_ARRAYS[feed_name]
    parsed = _successful(docs, [feed_name]).withColumn("_j", fj.parse(F.col("payload"), schema))
    ok = parsed.where(fj.is_object(F.col("_j")) & array(F.col("_j")).isNotNull())
    return _latest(ok.select(*DOC_COLUMNS))


def disabled_stations(docs: DataFrame) -> DataFrame:
    """Stations with any entry in the station_status documents that does not rent."""
    parsed = docs.select("system", fj.parse(F.col("payload"), fj.STATION_STATUS).alias("j"))
    entries = parsed.select("system", F.explode("j.data.stations").alias("s"))
    return entries.where(fj.flag(F.col("s.is_renting")) == F.lit(False)).select("system", "s.station_id").distinct()
