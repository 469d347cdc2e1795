"""Rolling figures from stored summaries stay within their stated error of the exact ones."""

from __future__ import annotations

import datetime as dt
import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from sunledger.operators import sketches
from sunledger.plans import reading_history
from sunledger.plans.context import Inputs

from .conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_quantiles_are_within_one_percent(spark, tables):
    folder = os.path.join(data_root(), tables)
    by_day = defaultdict(list)
    for r in Inputs(spark, folder).staged.select("area_code", "recorded_date", "meter_id", "demand_mw").toLocalIterator():
        by_day[r.area_code, r.recorded_date.date()].append((r.demand_mw, r.meter_id))
    got = reading_history.rolling_area_demand_quantiles(spark, folder).collect()
    assert {(r.area_code, r.recorded_date) for r in got} == by_day.keys() and len(got) == len(by_day)
    for r in got:
        window = sorted(x for back in range(28) for x in by_day.get((r.area_code, r.recorded_date - dt.timedelta(days=back)), ()))
        demand, meters = [d for d, _ in window], len({m for _, m in window})
        assert r.rows == len(window) and abs(r.approx_meters - meters) <= max(1, 0.05 * meters)
        for name, q in sketches.QUANTILES.items():
            wanted, value = math.ceil(q * len(window)), r[name]
            first, last = bisect_left(demand, value) + 1, bisect_right(demand, value)
            assert first <= last and max(first - wanted, wanted - last, 0) <= 0.01 * len(window), (r, name, wanted, first, last)


def test_only_days_with_new_readings_are_renewed(spark, tmp_path, monkeypatch):
    i = Inputs(spark, os.path.join(data_root(), "odd"))
    job = reading_history.AreaDaySummaries(spark, str(tmp_path / "summaries"))
    job.run_all(i, None)
    before = job.tables._index()
    job.run(i.staged, "2100-01-01 00:00:00Z")  # nothing has arrived since
    assert job.tables._index() == before
    # The rolling figures need no readings.
    monkeypatch.setattr(Inputs, "staged", None)
    assert job.rolling(1).count() == job.tables.table("rows").count()
