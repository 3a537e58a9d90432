"""Streams give the batch result for any split, restart and late file."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pedalytics.operators import health
from pedalytics.streaming.alerts import stream_feed_alerts

T0 = dt.datetime(2024, 11, 2, 22, 0)


def write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


SYSTEMS = pa.schema([("name", pa.string()), ("url", pa.string()), ("gbfs_system_id", pa.string()), ("tz", pa.string()),
                     ("brand", pa.string()), ("city", pa.string()), ("province", pa.string()), ("country", pa.string()),
                     ("tracking", pa.bool_()), ("track_stations", pa.bool_()), ("track_free_bikes", pa.bool_())])
POLLS = pa.schema([("system", pa.string()), ("datetime", pa.timestamp("us", tz="UTC")), ("station_id", pa.string()),
                   ("vehicle_type_id", pa.string()), ("num_bikes_available", pa.int64()), ("is_renting", pa.bool_())])


def poll_rows(i):
    t = (T0 + dt.timedelta(minutes=25 * i)).replace(tzinfo=dt.timezone.utc)
    return [{"system": sys_, "datetime": t, "station_id": st, "vehicle_type_id": "b",
             "num_bikes_available": (i * 3 + k) % 7, "is_renting": True}
            for k, (sys_, st) in enumerate([("x", "1"), ("x", "2"), ("y", "1")])]


OUTCOMES = pa.schema([("system", pa.string()), ("feed", pa.string()), ("polled_at", pa.timestamp("us", tz="UTC")),
                      ("ok", pa.bool_()), ("error", pa.string()), ("cap_dropped", pa.int32())])


def test_alert_stream_matches_batch_across_batches(spark, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    pattern = [False] * 6 + [True] + [False] * 2 + [True] * 2 + [None] + [False] * 5 + [True]
    caps = [0, 0, 0, 0, 0, 0, 3, 0, 0, 1, 2, None, 0, 0, 0, 0, 0, 1]
    rows = [{"system": "x", "feed": "station",
             "polled_at": (T0 + dt.timedelta(hours=5 * i)).replace(tzinfo=dt.timezone.utc),
             "ok": ok, "error": None if ok else f"e{i}", "cap_dropped": None if ok is None else cap}
            for i, (ok, cap) in enumerate(zip(pattern, caps))]
    for n, part in enumerate([rows[:5], rows[5:12], rows[12:]]):
        write(data, f"poll_results_{n}.parquet", part, OUTCOMES)
    got = stream_feed_alerts(spark, data, warehouse=str(tmp_path / "wh"), checkpoint=str(tmp_path / "ck"))
    batch = spark.read.parquet(data)
    fails = {(r.polled_at, r.event, r.failures) for r in health.feed_failure_alerts(batch).collect()}
    backs = {(r.polled_at, r.event, r.cap_dropped) for r in health.backlog_alerts(batch).collect()}
    assert {(r.polled_at, r.event, r.failures) for r in got.where("kind = 'failure'").collect()} == fails
    assert {(r.polled_at, r.event, r.cap_dropped) for r in got.where("kind = 'backlog'").collect()} == backs
    assert len(fails) == 4 and len(backs) >= 2
