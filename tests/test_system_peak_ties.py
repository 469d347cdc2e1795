"""Ties of the system's peak between half hours whose means only differ by rounding. Readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

from sunledger.operators import areas


def test_earliest_of_equal_half_hours_is_the_peak(spark):
    day = dt.date(2024, 1, 1)
    # 100 at midnight; 100/3 and 200/3 half an hour later.
    rows = [(1, day, 0, 1, 100), (1, day, 1, 3, 100), (2, day, 1, 3, 200), (1, day, 2, 1, 99)]
    half_hours = spark.createDataFrame(rows, "meter_id long, day date, half_hour int, n long, sum_d long")
    assert [r.peak_period_start_at.minute for r in areas.system_daily_peak(half_hours).collect()] == [0]
    assert [(r.meter_id, r.share_pct) for r in areas.meter_share_at_system_peak(half_hours).collect()] == [(1, 100.0)]
