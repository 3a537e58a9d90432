"""Stations are grouped by when they are used, no worse than by their busiest block of hours."""

import datetime as dt

import numpy as np
import pytest

from conftest import data_dir
from pedalytics.operators.usage_groups import station_profiles, usage_groups
from pedalytics.plans.inputs import history, registry
from pedalytics.plans.insights import station_usage_groups


def spread(profiles, groups):
    """The sum of squared distances from the groups' means."""
    return sum(((profiles[groups == g] - profiles[groups == g].mean(0)) ** 2).sum() for g in np.unique(groups))


def test_groups_are_tight_and_settled(spark, scratch_dir):
    found = station_usage_groups(spark, data_dir(), scratch_dir).toPandas()
    stored = station_profiles(history(spark, data_dir()), registry(spark, data_dir())).toPandas()
    both = stored.merge(found, on=["system", "station_id"])
    assert len(both) == len(stored) == len(found) and both["usage_group"].between(1, 6).all()
    profiles, groups = np.array(both["profile"].tolist()), both["usage_group"].to_numpy()
    assert np.allclose(profiles.sum(1), 1)
    blocks = (profiles[:, :24] + profiles[:, 24:]).reshape(len(both), 6, 4).sum(2).argmax(1)
    assert spread(profiles, groups) <= spread(profiles, blocks) + 1e-9
    names = np.unique(groups)
    distances = np.array([np.linalg.norm(profiles - profiles[groups == g].mean(0), axis=1) for g in names])
    own = distances[np.searchsorted(names, groups), np.arange(len(both))]
    assert both["distance"].to_numpy() == pytest.approx(own)
    assert (distances.min(0) < own - 1e-12).sum() <= np.ceil(len(both) / 100)


def test_profiles_hold_local_working_days_only(spark):
    friday = dt.datetime(2024, 5, 31, 23, tzinfo=dt.UTC)  # 19:00 in Toronto
    hours = [(friday, "a", 3, 0), (friday, "a", 0, 1), (friday + dt.timedelta(hours=5), "a", 9, 9), (friday, "unused", 0, 0), (friday, None, 5, 5)]
    rows = spark.createDataFrame([("s", *row) for row in hours], "system string, datetime timestamp, station_id string, trips long, returns long")
    registered = spark.createDataFrame([("s", "America/Toronto")], "name string, tz string")
    (found,) = station_profiles(rows, registered).collect()
    assert {i: share for i, share in enumerate(found["profile"]) if share} == {19: 0.75, 24 + 19: 0.25}
    assert usage_groups(station_profiles(rows, registered)).first()["distance"] == 0
    assert usage_groups(station_profiles(rows.limit(0), registered)).count() == 0
