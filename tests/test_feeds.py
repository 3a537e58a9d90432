"""Parsing of landed feed documents, including malformed ones.

All documents below are made up for the tests."""

import datetime as dt
import json

from pedalytics.operators import feeds
from pedalytics.schemas import BIKE_SYSTEMS, FEED_DOCS

T = dt.datetime(2024, 11, 3, 16, 0)


def docs(spark, rows):
    return spark.createDataFrame(
        [(s, f, T + dt.timedelta(minutes=i), st, err, p) for i, (s, f, st, err, p) in enumerate(rows)], FEED_DOCS
    )


def reg(spark):
    return spark.createDataFrame([
        ("a", "u", None, "UTC", None, None, None, None, True, None, None),
        ("b", "u", None, "UTC", None, None, None, None, False, None, None),
    ], BIKE_SYSTEMS)


def test_rejection_reasons(spark):
    df = docs(spark, [
        ("a", "station_status", None, "timeout", None),
        ("a", "station_status", 503, "err", "<html>503</html>"),
        ("a", "station_status", 200, None, None),
        ("a", "station_status", 200, None, '{"data": {"stations": [1,'),
        ("a", "station_status", 200, None, '"Rate limit exceeded"'),
        ("a", "station_status", 200, None, '{"data": {"stations": []}}'),
    ])
    reasons = [r.reason for r in feeds.rejected_documents(df).orderBy("fetched_at").collect()]
    assert reasons == ["timeout", "http", "empty", "not_json", "not_object"]


def test_station_status_variants(spark):
    doc = {"data": {"stations": [
        {"station_id": "007", "num_bikes_available": 4, "is_renting": 0,
         "vehicle_types_available": [{"vehicle_type_id": "e", "count": 1}, {"vehicle_type_id": "b", "count": 3}]},
        {"station_id": "008", "num_bikes_available": 2, "is_renting": "true"},
        {"station_id": "009", "num_bikes_available": 2, "is_renting": True, "vehicle_types_available": []},
        {"station_id": "007", "num_bikes_available": 9, "is_renting": 1,
         "vehicle_types_available": [{"vehicle_type_id": "e", "count": 9}]},
    ]}}
    untyped = {"data": {"stations": [{"station_id": "1", "num_bikes_available": 5, "is_renting": "false",
                                      "last_updated": "2024-11-03T15:00:00Z"}]}}
    df = docs(spark, [("a", "station_status", 200, None, json.dumps(doc)),
                      ("a", "station_status", 200, None, json.dumps(untyped))])
    rows = {(r.station_id, r.vehicle_type_id): (r.num_bikes_available, r.is_renting, r.datetime)
            for r in feeds.parse_station_status(df).collect()}
    assert rows == {
        ("007", "e"): (1, False, T), ("007", "b"): (3, False, T), ("008", None): (2, True, T),
        ("1", ""): (5, False, dt.datetime(2024, 11, 3, 15, 0)),
    }


def test_free_bike_defaults(spark):
    no_station = {"last_updated": 1730649600, "data": {"bikes": [
        {"bike_id": "x", "lat": 1.0, "lon": 2.0},
        {"bike_id": "y", "lat": 1.0, "lon": 2.0, "vehicle_type_id": "s"},
        {"bike_id": None, "lat": 1.0, "lon": 2.0}]}}
    top_level = {"vehicles": [{"vehicle_id": "v", "station_id": "9", "vehicle_type_id": "e"},
                              {"vehicle_id": "w", "vehicle_type_id": "e"}]}
    df = docs(spark, [("a", "free_bike_status", 200, None, json.dumps(no_station)),
                      ("a", "vehicle_status", 200, None, json.dumps(top_level)),
                      ("a", "free_bike_status", 200, None, json.dumps({"data": {"bikes": []}}))])
    rows = sorted(((r.station_id, r.vehicle_type_id, r.lat, r.lon, r.num_bikes_available)
                   for r in feeds.parse_free_bike_status(df).collect()), key=str)
    assert rows == sorted([("", "", 1.0, 2.0, 2), ("9", "e", 0.0, 0.0, 1), (None, "e", 0.0, 0.0, 1)], key=str)


def test_outcomes_and_tracking(spark):
    df = docs(spark, [
        ("a", "station_status", 200, None, '{"data": {"stations": []}}'),
        ("a", "station_status", 200, None, '"nope"'),
        ("b", "station_status", 200, None, '{"data": {"stations": []}}'),
        ("c", "free_bike_status", 200, None, '{"bikes": []}'),
    ])
    out = [(r.system, r.ok, r.error is not None) for r in feeds.poll_outcomes(df, reg(spark)).orderBy("polled_at").collect()]
    assert out == [("a", True, False), ("a", False, True), ("b", None, False), ("c", None, False)]


def test_discovery_first_name_wins_and_fr_only_gives_nothing(spark):
    en = {"data": {"en": {"feeds": [{"name": "station_status", "url": "u1"}, {"name": "station_status", "url": "u2"},
                                    {"name": "other", "url": "u3"}]}}}
    plain = {"data": {"feeds": [{"name": "vehicle_types", "url": "v1"}]}}
    fr = {"data": {"fr": {"feeds": [{"name": "station_status", "url": "f"}]}}}
    df = docs(spark, [("a", "gbfs", 200, None, json.dumps(en)), ("b", "gbfs", 200, None, json.dumps(plain)),
                      ("c", "gbfs", 200, None, json.dumps(fr))])
    out = sorted((r.system, r.feed_name, r.url) for r in feeds.discover_feeds(df).collect())
    assert out == [("a", "station_status", "u1"), ("b", "vehicle_types", "v1")]
