"""Unusual windows on a few made-up minutes, with the test worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from murmur.plans.alerts import unusual_windows

NOON = dt.datetime(2024, 1, 1, 12)
SCHEMA = "minute_start timestamp, posts long, positive long, neutral long, negative long"


def at(minute):
    return NOON + dt.timedelta(minutes=minute)


def test_share_is_held_against_the_baseline_only(spark):
    # Minute 0 lies outside the two-hour baseline of the windows that start after minute 120.
    minutes = [(at(0), 1, 0, 0, 50), (at(60), 9, 30, 60, 10), (at(130), 2, 1, 0, 9), (at(200), 1, 0, 0, 0)]
    rows = {r.window_start: r for r in unusual_windows(spark.createDataFrame(minutes, SCHEMA), "2 hours").collect()}
    assert len(rows) == 60
    first = rows[at(-14)]
    assert (first.counted, first.base_counted, first.z, first.alert) == (50, 0, None, False)
    raised = rows[at(125)]
    assert (raised.counted, raised.negative, raised.base_counted, raised.base_negative) == (10, 9, 100, 10)
    assert math.isclose(raised.z, 8 / math.sqrt(0.9)) and raised.alert
    usual = rows[at(120)]  # minute 0 still counts here
    assert (usual.base_counted, usual.base_negative, usual.alert) == (150, 60, True)
    silent = rows[at(200)]
    assert (silent.counted, silent.z, silent.alert) == (0, None, False)


def test_no_minutes_give_no_windows(spark):
    assert unusual_windows(spark.createDataFrame([], SCHEMA)).count() == 0
