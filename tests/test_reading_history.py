"""Versions of readings and months as once known, on readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sunledger.operators import history, staging
from sunledger.plans.reading_history import ReadingHistory
from sunledger.sources import StoredTables, scan_readings

from .conftest import write_tables

T0 = dt.datetime(2024, 2, 1)


def staged_of(spark, folder, rows):
    """Rows are (meter, day, time, demand, solar, hours after T0)."""
    full = [(m, "AR01", day, t, d, s, 0, T0 + dt.timedelta(hours=h)) for m, day, t, d, s, h in rows]
    return staging.stage_readings(scan_readings(spark, f"{write_tables(str(folder), full)}/power_readings.parquet"))


def at(hours):
    return f"{T0 + dt.timedelta(hours=hours)}Z"


def test_versions_of_worked_readings(spark, tmp_path):
    day, t = "2024/01/31", "10:00:00"
    rows = [
        (1, day, t, 5, 1, 0), (1, "2024/1/31", t, 5, 1, 3), (1, day, t, 7, 1, 4), (1, day, t, 6, 9, 4),  # a copy; of two at once, the larger
        (1, day, t, 5, 1, 8), (2, day, t, 4, 0, 2),  # back to the first values
    ]
    got = history.reading_versions(history.arrived_values(staged_of(spark, tmp_path, rows)))
    hour = lambda x: None if x is None else (x - T0).total_seconds() / 3600
    assert sorted((r.meter_id, r.version, r.demand_mw, hour(r.valid_from), hour(r.valid_to)) for r in got.collect()) == [
        (1, 1, 5, 0, 4), (1, 2, 7, 4, 8), (1, 3, 5, 8, None), (2, 1, 4, 2, None),
    ]


@pytest.fixture
def many(spark, tmp_path):
    rng = random.Random(8)
    rows = [(rng.randrange(3), f"2024/0{rng.randrange(1, 3)}/01", f"0{rng.randrange(4)}:00:00", rng.randrange(3), rng.randrange(2), rng.randrange(20)) for _ in range(400)]
    return staged_of(spark, tmp_path / "tables", rows).persist()


def test_a_run_reduces_its_rows_once(spark, many, tmp_path, monkeypatch):
    """The partitions of the new rows are found without merging these first."""
    touched, plans = StoredTables.touched, []

    def noted(self, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return touched(self, rows)

    monkeypatch.setattr(StoredTables, "touched", noted)
    ReadingHistory(spark, f"{tmp_path}/history", buckets=2).run(many, at(8))
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_stopped_run_leaves_the_history_readable(spark, many, tmp_path, monkeypatch):
    job = ReadingHistory(spark, f"{tmp_path}/history", buckets=2)
    job.run(many, at(8))
    before = sorted(map(str, job.table().collect()))
    names = "sunledger.sources.versions.folder_names"
    with monkeypatch.context() as m:
        m.setattr(names, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            job.run(many, at(19))
    assert sorted(map(str, job.table().collect())) == before
    job.run(many, at(19))
    assert sorted(map(str, job.table().collect())) == sorted(map(str, history.reading_versions(history.arrived_values(many)).collect()))


def test_late_and_corrected_readings_after_the_close(spark, tmp_path):
    day = 24  # hours; January closes on 3 February at 00:00, two days after T0
    rows = [
        (1, "2024/01/10", "00:00:00", 120, 12, 0), (1, "2024/01/10", "00:00:00", 60, 12, 2 * day - 1),  # corrected in time
        (1, "2024/01/11", "00:00:00", 60, 0, 0), (1, "2024/01/11", "00:00:00", 90, 0, 2 * day),  # corrected at the close: too late
        (1, "2024/01/12", "00:00:00", 12, 24, 3 * day),  # late
        (1, "2024/01/12", "00:05:00", 0, 0, 0), (1, "2024/01/12", "00:05:00", 0, 0, 4 * day),  # a copy
        (2, "2024/01/12", "00:00:00", 12, 0, 5 * day),  # nothing at the close
    ]
    got = history.month_close_restatement(staged_of(spark, tmp_path, rows)).drop("month_start_date").collect()
    assert sorted(map(tuple, got)) == [(1, 10.0, 13.5, 1.0, 3.0, 1, 1, 35.0), (2, 0.0, 1.0, 0.0, 0.0, 1, 0, None)]
