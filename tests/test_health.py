"""Failure and backlog alerts: batch scan against a direct simulation."""

import datetime as dt
import random

import pandas as pd

from pedalytics.operators import health
from pedalytics.streaming.alerts import alert_events

SCHEMA = "system string, feed string, polled_at timestamp, ok boolean, error string, cap_dropped int"
T0 = dt.datetime(2024, 11, 1, 22, 0)


def outcomes(spark, seq, step_minutes=20):
    rows = [("s", "station", T0 + dt.timedelta(minutes=step_minutes * i), ok, None if ok else f"e{i}", cap)
            for i, (ok, cap) in enumerate(seq)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_failure_threshold_two(spark):
    seq = [(False, 0), (True, 0), (False, 0), (False, 0), (False, 0), (True, 0)]
    df, rows = outcomes(spark, seq)
    events = [(r.polled_at, r.event, r.failures) for r in health.feed_failure_alerts(df, 2).orderBy("polled_at").collect()]
    assert events == [(rows[3][2], "FAILURE", 2), (rows[5][2], "RECOVERED", 3)]


def test_backlog_latch(spark):
    seq = [(True, 5), (True, 1), (True, 1), (True, 0), (True, 1), (True, 2), (False, 0)]
    df, rows = outcomes(spark, seq)
    events = [(r.polled_at, r.event) for r in health.backlog_alerts(df).orderBy("polled_at").collect()]
    assert events == [(rows[0][2], "BACKLOG"), (rows[3][2], "RECOVERED"), (rows[5][2], "BACKLOG"),
                      (rows[6][2], "RECOVERED")]


def test_batch_scan_equals_simulation_across_days(spark):
    rng = random.Random(7)
    seq = []
    for _ in range(400):
        ok = None if rng.random() < 0.05 else rng.random() < 0.6
        cap = None if ok is None else (0 if not ok else rng.choice([0, 1, 1, 2, 3]))
        seq.append((ok, cap))
    # 3-hour steps: runs of failures cross many day boundaries
    df, rows = outcomes(spark, seq, step_minutes=180)
    pdf = pd.DataFrame(rows, columns=["system", "feed", "polled_at", "ok", "error", "cap_dropped"])
    expected, _, _ = alert_events(pdf, 0, False, 3)
    want_fail = sorted((e[5], e[1], e[2]) for e in expected if e[0] == "failure")
    want_back = sorted((e[5], e[1], e[4]) for e in expected if e[0] == "backlog")
    got_fail = sorted((r.polled_at, r.event, r.failures) for r in health.feed_failure_alerts(df, 3).collect())
    got_back = sorted((r.polled_at, r.event, r.cap_dropped) for r in health.backlog_alerts(df).collect())
    assert got_fail == [(pd.Timestamp(t).to_pydatetime(), e, f) for t, e, f in want_fail]
    assert got_back == [(pd.Timestamp(t).to_pydatetime(), e, c) for t, e, c in want_back]


def test_feed_summary_window_is_inclusive(spark):
    rows = [("s", "station", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), 1, 0) for h in range(30)]
    df = spark.createDataFrame(rows, "system string, feed string, datetime timestamp, trips long, returns long")
    row = health.feed_summary(df).first()
    assert row.trips_24h == 25
