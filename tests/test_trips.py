"""Trip inference rules on small hand-built polls."""

import datetime as dt
import re

import pytest

from pedalytics.operators import stations
from pedalytics.operators import trips as tr

T0 = dt.datetime(2024, 6, 1, 10, 0)
SNAP = "system string, datetime timestamp, station_id string, vehicle_type_id string, num_bikes_available bigint"


def registry(spark, zones=(("s", "UTC"),)):
    rows = [(name, "u", None, tz, None, None, None, None, True, True, True) for name, tz in zones]
    from pedalytics.schemas import BIKE_SYSTEMS

    return spark.createDataFrame(rows, BIKE_SYSTEMS)


def polls(spark, rows, system="s"):
    return spark.createDataFrame([(system, t, st, ty, n) for t, st, ty, n in rows], SNAP)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def totals(df):
    rows = df.collect()
    return sum(r.trips for r in rows), sum(r.returns for r in rows)


def test_every_change_between_polls_counts(spark):
    dock = [12, 9, 9, 14, 13]
    rows = [(at(7 * i), "harbour", "cargo", n) for i, n in enumerate(dock)]
    assert totals(tr.station_trips(polls(spark, rows), registry(spark))) == (3 + 1, 5)


def test_a_move_between_docks_is_a_trip_and_a_return(spark):
    rows = [(at(20 * i), dock, kind, n) for dock, kind, counts in [
        ("harbour", "cargo", (2, 1, 1)), ("harbour", "tandem", (6, 6, 4)), ("mill", "cargo", (0, 0, 1))]
        for i, n in enumerate(counts)]
    out = tr.station_trips(polls(spark, rows), registry(spark)).groupBy("station_id", "vehicle_type_id").sum("trips", "returns")
    assert {tuple(r) for r in out.collect()} == {("harbour", "cargo", 1, 0), ("harbour", "tandem", 2, 0), ("mill", "cargo", 0, 1)}


def test_empty_input_gives_no_rows(spark):
    assert tr.station_trips(polls(spark, []), registry(spark)).count() == 0


def test_missing_reading_never_bridges(spark):
    rows = [(at(0), "A", "b", 5), (at(10), "A", "b", 2),
            (at(0), "B", "b", 1), (at(5), "B", "b", 1), (at(10), "B", "b", 1)]
    out = tr.station_trips(polls(spark, rows), registry(spark)).where("station_id = 'A'")
    assert totals(out) == (0, 0)


def test_delta_is_dated_to_the_earlier_poll(spark):
    rows = [(dt.datetime(2024, 6, 1, 10, 55), "A", "b", 5), (dt.datetime(2024, 6, 1, 11, 0), "A", "b", 3)]
    out = {r.datetime.hour: (r.trips, r.returns) for r in tr.station_trips(polls(spark, rows), registry(spark)).collect()}
    assert out == {10: (2, 0), 11: (0, 0)}


def test_duplicates_average_then_truncate(spark):
    down = [(at(0), "A", "b", 4), (at(0), "A", "b", 5), (at(5), "A", "b", 2)]
    up = [(at(0), "A", "b", 2), (at(5), "A", "b", 4), (at(5), "A", "b", 5)]
    assert totals(tr.station_trips(polls(spark, down), registry(spark))) == (2, 0)
    assert totals(tr.station_trips(polls(spark, up), registry(spark))) == (0, 2)


def test_null_and_empty_types_are_distinct_keys(spark):
    rows = [(at(0), "A", None, 5), (at(5), "A", None, 4), (at(0), "A", "", 1), (at(5), "A", "", 3)]
    out = {r.vehicle_type_id: (r.trips, r.returns) for r in tr.station_trips(polls(spark, rows), registry(spark)).collect()}
    assert out == {None: (1, 0), "": (0, 2)}


def test_repeated_autumn_hour_stays_two_buckets(spark):
    rows = [(dt.datetime(2024, 11, 3, 5, 30), "A", "b", 5), (dt.datetime(2024, 11, 3, 6, 30), "A", "b", 4)]
    reg = registry(spark, (("s", "America/Toronto"),))
    hours = sorted(r.datetime for r in tr.station_trips(polls(spark, rows), reg).collect())
    assert hours == [dt.datetime(2024, 11, 3, 5, 0), dt.datetime(2024, 11, 3, 6, 0)]


def test_half_hour_zone_bucket(spark):
    rows = [(dt.datetime(2024, 1, 1, 6, 10), "A", "b", 5), (dt.datetime(2024, 1, 1, 6, 20), "A", "b", 4)]
    reg = registry(spark, (("s", "Asia/Kolkata"),))
    hours = {r.datetime for r in tr.station_trips(polls(spark, rows), reg).collect()}
    assert hours == {dt.datetime(2024, 1, 1, 5, 30)}


def test_unregistered_systems_drop_out(spark):
    rows = [(at(0), "A", "b", 5), (at(5), "A", "b", 4)]
    assert tr.station_trips(polls(spark, rows, system="other"), registry(spark)).count() == 0


def test_next_poll_crosses_days_and_gaps(spark):
    times = [dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 3, 0, 10), dt.datetime(2024, 1, 3, 0, 20)]
    df = spark.createDataFrame([("s", t) for t in times], "system string, datetime timestamp")
    nxt = {r.datetime: r.next_poll for r in tr.next_poll_times(df).collect()}
    assert nxt == {times[0]: times[1], times[1]: times[2], times[2]: None}


def test_location_key_choice(spark):
    schema = "system string, station_id string, lat double, lon double"
    two_two = [("a", "1", 1.0, 1.0), ("a", "2", 2.0, 2.0)]
    two_three = [("b", "1", 1.0, 1.0), ("b", "2", 2.0, 2.0), ("b", "2", 3.0, 3.0)]
    modes = {r.system: r.mode for r in tr.choose_location_key(spark.createDataFrame(two_two + two_three, schema)).collect()}
    assert modes == {"a": "station", "b": "coordinates"}


def test_lone_vehicle_leaving_counts_nothing(spark):
    schema = SNAP + ", lat double, lon double"
    rows = [("s", at(0), None, "b", 1, 1.0, 1.0), ("s", at(0), None, "b", 1, 2.0, 2.0), ("s", at(0), None, "b", 1, 3.0, 3.0),
            ("s", at(5), None, "b", 1, 2.0, 2.0), ("s", at(5), None, "b", 1, 3.0, 3.0)]
    out = tr.free_bike_trips(spark.createDataFrame(rows, schema), registry(spark))
    assert totals(out) == (0, 0)
    assert {r.station_id for r in out.collect()} == {None}


def test_cap_and_latest(spark):
    rows = [(at(i), "A", "b", i) for i in range(8)] + [(at(7), "B", "b", 1)]
    capped = tr.cap_snapshots(polls(spark, rows), 5).collect()
    assert {r.dropped_polls for r in capped} == {3}
    assert len({r.datetime for r in capped}) == 5
    latest = tr.latest_snapshot(polls(spark, rows)).collect()
    assert sorted(r.station_id for r in latest) == ["A", "B"]


def test_sum_over_days_equals_sum_over_hours(spark):
    rows = [(T0 + dt.timedelta(hours=5 * i), "A", "b", (i * 7) % 11) for i in range(12)]
    reg = registry(spark, (("s", "America/Vancouver"),))
    hourly = tr.station_trips(polls(spark, rows), reg)
    assert totals(tr.rollup(hourly, reg, "day")) == totals(hourly)


@pytest.mark.parametrize("job", [tr.snapshot_deltas, stations.station_empty_time])
def test_readings_are_shuffled_once(spark, job):
    plan = job(polls(spark, [(at(0), "1", "b", 3), (at(5), "1", "b", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*station_id", plan)) == 1


@pytest.mark.parametrize("job", [tr.snapshot_deltas, stations.station_empty_time])
def test_more_readings_get_more_partitions(spark, job, monkeypatch):
    monkeypatch.setattr(tr, "READINGS_PER_TASK", 2)
    plan = job(polls(spark, [(at(i), str(i), "b", 3) for i in range(40)]))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\([^\n]*station_id[^\n]*, 21\)", plan)
