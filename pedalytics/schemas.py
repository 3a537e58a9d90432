"""Fixed schemas of the stored tables.

Every table is read with an explicit schema so that a schema drift in the
landed files fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L, I, D, B = StringType(), TimestampType(), LongType(), IntegerType(), DoubleType(), BooleanType()

BIKE_SYSTEMS = _schema(
    ("name", S), ("url", S), ("gbfs_system_id", S), ("tz", S), ("brand", S), ("city", S),
    ("province", S), ("country", S), ("tracking", B), ("track_stations", B), ("track_free_bikes", B),
)
SYSTEM_CATALOG = _schema(("system_id", S), ("discovery_url", S))
FEED_DOCS = _schema(
    ("system", S), ("feed_name", S), ("fetched_at", TS), ("http_status", I), ("error", S), ("payload", S),
)
STATION_POLLS = _schema(
    ("system", S), ("datetime", TS), ("station_id", S), ("vehicle_type_id", S),
    ("num_bikes_available", L), ("is_renting", B),
)
DOCKLESS_POLLS = _schema(
    ("system", S), ("datetime", TS), ("station_id", S), ("vehicle_type_id", S), ("lat", D), ("lon", D),
    ("num_bikes_available", L), ("is_renting", B),
)
POLL_ARRIVALS = _schema(("system", S), ("datetime", TS), ("arrived_at", TS))
POLL_RESULTS = _schema(
    ("system", S), ("feed", S), ("polled_at", TS), ("ok", B), ("error", S), ("cap_dropped", I),
)
TRIP_HISTORY = _schema(
    ("system", S), ("feed", S), ("source_file", S), ("datetime", TS), ("station_id", S),
    ("vehicle_type_id", S), ("trips", L), ("returns", L),
)
STATION_LIST = _schema(("system", S), ("station_id", S), ("name", S), ("lat", D), ("lon", D), ("active", B))
API_KEYS = _schema(
    ("id", L), ("key", S), ("name", S), ("email", S), ("description", S), ("created", TS), ("active", B),
)
API_REQUESTS = _schema(
    ("id", L), ("ts", TS), ("endpoint", S), ("query_string", S), ("status_code", I), ("response_ms", I),
)

TABLES = {
    "bike_systems": BIKE_SYSTEMS,
    "system_catalog": SYSTEM_CATALOG,
    "feed_docs": FEED_DOCS,
    "station_polls": STATION_POLLS,
    "dockless_polls": DOCKLESS_POLLS,
    "poll_arrivals": POLL_ARRIVALS,
    "poll_results": POLL_RESULTS,
    "trip_history": TRIP_HISTORY,
    "station_list": STATION_LIST,
    "api_keys": API_KEYS,
    "api_requests": API_REQUESTS,
}

# Activity facts: the hourly and daily tables, and every activity query result.
ACTIVITY = _schema(
    ("system", S), ("datetime", TS), ("station_id", S), ("vehicle_type_id", S), ("trips", L), ("returns", L),
)
# The stored hourly and daily tables add the feed and the local partition columns.
ACTIVITY_STORE = _schema(
    ("system", S), ("feed", S), ("year", I), ("month", I), ("datetime", TS), ("station_id", S),
    ("vehicle_type_id", S), ("trips", L), ("returns", L),
)
