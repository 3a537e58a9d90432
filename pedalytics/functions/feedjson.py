"""JSON schemas of the GBFS documents and expressions over them.

Every leaf field is read as a string, which keeps the raw token text, and
converted afterwards: a field of an unexpected type then costs only its own
value, not the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

_FEED_LIST = "array<struct<name: string, url: string>>"
DISCOVERY = f"data struct<en: struct<feeds: {_FEED_LIST}>, feeds: {_FEED_LIST}>, {CORRUPT} string"

_STATION_STATUS = (
    "struct<station_id: string, num_bikes_available: string, is_renting: string, last_reported: string, "
    "last_updated: string, vehicle_types_available: array<struct<vehicle_type_id: string, count: string>>>"
)
STATION_STATUS = f"data struct<stations: array<{_STATION_STATUS}>>, {CORRUPT} string"

_VEHICLE = (
    "struct<bike_id: string, vehicle_id: string, station_id: string, vehicle_type_id: string, "
    "lat: string, lon: string>"
)
FREE_BIKES = (
    f"last_updated string, data struct<bikes: array<{_VEHICLE}>, vehicles: array<{_VEHICLE}>>, "
    f"bikes array<{_VEHICLE}>, vehicles array<{_VEHICLE}>, {CORRUPT} string"
)

_STATION_INFO = "array<struct<station_id: string, name: string, lat: string, lon: string>>"
STATION_INFORMATION = f"data struct<stations: {_STATION_INFO}>, stations {_STATION_INFO}, {CORRUPT} string"

VEHICLE_TYPES = (
    "data struct<vehicle_types: array<struct<vehicle_type_id: string, form_factor: string, "
    f"propulsion_type: string>>>, {CORRUPT} string"
)

SYSTEM_INFORMATION = (
    "data struct<system_id: string, name: string, timezone: string, language: string, operator: string>, "
    f"{CORRUPT} string"
)

STATUS_FEEDS = {"station_status": "station", "free_bike_status": "free_bike", "vehicle_status": "free_bike"}
DISCOVERED_FEEDS = [
    "station_status", "station_information", "system_information",
    "free_bike_status", "vehicle_status", "vehicle_types",
]


def parse(payload: Column, schema: str) -> Column:
    """Parse a document; malformed text and non-object JSON set the corrupt
    record field instead of failing."""
    return F.from_json(payload, schema, PARSE_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def number(text: Column, kind: str = "double") -> Column:
    """A count or coordinate; text that is no number gives NULL."""
    value = text.try_cast("double")
    return value if kind == "double" else value.try_cast(kind)


def feed_time(text: Column) -> Column:
    """A feed timestamp given as epoch seconds or as RFC 3339 text."""
    numeric = F.regexp_like(text, F.lit(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"))
    seconds = F.trim(text).try_cast("double")
    return F.when(numeric, F.timestamp_micros((seconds * 1_000_000).cast("long"))).otherwise(
        F.try_to_timestamp(text)
    )


def flag(text: Column) -> Column:
    """``1``/``true`` is true, ``0``/``false`` is false, anything else NULL."""
    lowered = F.lower(F.trim(text))
    return (
        F.when(lowered.isin("1", "true"), F.lit(True))
        .when(lowered.isin("0", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
