"""Query-string handling of the usage log and period bounds."""

import datetime as dt

from pedalytics.operators import activity as act

REQ = "id bigint, ts timestamp, endpoint string, query_string string, status_code int, response_ms int"
KEYS = "id bigint, key string, name string, email string, description string, created timestamp, active boolean"
T = dt.datetime(2024, 10, 1)


def test_period_bounds_cover_the_whole_period():
    assert act.period_bounds("2031123107", freq="d") == ("2031123100", "2031123123")
    assert act.period_bounds("2027020119", freq="m") == ("2027020100", "2027022823")
    assert act.period_bounds("2031123123", freq="y") == ("2031010100", "2031123123")
