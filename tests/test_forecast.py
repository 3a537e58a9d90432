"""The daily forecast is better than repeating last week and learns from the past only."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from pedalytics.operators.forecast import forecast_daily_trips
from pedalytics.plans.inputs import history, registry

FIRST = dt.date(2024, 10, 1)


def test_forecast_beats_last_week_and_ignores_later_rows(spark):
    hist, reg = history(spark, data_dir()), registry(spark, data_dir())
    rows = {(r.system, r.day): r for r in forecast_daily_trips(hist, reg, FIRST, 31).collect()}
    september = {(r.system, r.day): r.actual for r in forecast_daily_trips(hist, reg, dt.date(2024, 9, 24), 7).collect()}
    assert len(rows) == 31 * len({system for system, _ in rows})

    def last_week(system, day):
        back = day
        while back >= FIRST:
            back -= dt.timedelta(days=7)
        return september.get((system, back), 0)

    assert all(r.predicted >= 0 for r in rows.values())
    error = sum(abs(r.predicted - r.actual) for r in rows.values())
    assert error <= sum(abs(last_week(*key) - r.actual) for key, r in rows.items())

    later = F.when(F.col("datetime") >= F.lit("2024-10-02").cast("timestamp"), 0).otherwise(F.col("trips"))
    changed = forecast_daily_trips(hist.withColumn("trips", later), reg, FIRST, 31).collect()
    assert {(r.system, r.day): r.predicted for r in changed} == {key: r.predicted for key, r in rows.items()}
