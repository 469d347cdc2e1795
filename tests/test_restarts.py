"""Stored state across restarts: each step uses a new job object, and some steps stop midway.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import rollups, staging
from sunledger.plans import products
from sunledger.plans.refresh import IncrementalDaily, LatestReadings, rebuild_year
from sunledger.sources import scan_readings

from .conftest import write_tables

T0 = dt.datetime(2024, 1, 10)


def staged_of(spark, folder):
    return staging.stage_readings(scan_readings(spark, f"{folder}/power_readings.parquet"))


def reading(meter, day, time, demand, hours):
    return (meter, "AR01", day, time, demand, 10, 5, T0 + dt.timedelta(hours=hours))


@pytest.fixture
def staged(spark, tmp_path):
    rows = [
        reading(1, "2024/01/01", "00:00:00", 100, 0),
        reading(1, "2024/01/01", "00:05:00", 200, 1),
        reading(2, "2024/02/01", "00:00:00", 300, 5),
        reading(1, "2024/01/01", "00:00:00", 150, 9),
    ]
    return staged_of(spark, write_tables(str(tmp_path / "tables"), rows))


def arrived(staged, first, last):
    hour = F.col("ingested_at").between(T0 + dt.timedelta(hours=first), T0 + dt.timedelta(hours=last))
    return staged.where(hour)


def test_new_upsert_job_keeps_newer_readings(spark, staged, tmp_path):
    for first, last in ((5, 9), (0, 1)):
        LatestReadings(spark, f"{tmp_path}/latest").merge(arrived(staged, first, last))
    got = LatestReadings(spark, f"{tmp_path}/latest").table().collect()
    assert sorted((r.meter_id, r.recorded_time, r.demand_mw) for r in got) == [(1, "00:00:00", 150), (1, "00:05:00", 200), (2, "00:00:00", 300)]


def test_upsert_leaves_a_table_that_is_being_read(spark, staged, tmp_path):
    job = LatestReadings(spark, f"{tmp_path}/latest")
    job.merge(arrived(staged, 0, 5))
    before = job.table()
    job.merge(arrived(staged, 9, 9))
    demands = lambda rows: sorted(r.demand_mw for r in rows.collect())
    assert demands(before) == [100, 200, 300] and demands(job.table()) == [150, 200, 300]


def cutoff(hours):
    return f"{T0 + dt.timedelta(hours=hours):%Y-%m-%d %H:%M:%S}"


def daily(rows):
    return sorted(map(str, rows.select("meter_id", "recorded_date", "record_count").collect()))


def test_run_without_new_rows_commits(spark, staged, tmp_path):
    for hours in (1, 3, 9):
        IncrementalDaily(spark, f"{tmp_path}/state").run(staged, cutoff(hours))
    job = IncrementalDaily(spark, f"{tmp_path}/state")
    assert job.last_cutoff() == cutoff(9)
    assert daily(job.table()) == daily(rollups.finish(rollups.partials(staged, "day"), "day"))


def test_stopped_run_is_finished_before_the_next(spark, staged, tmp_path, monkeypatch):
    IncrementalDaily(spark, f"{tmp_path}/state").run(staged, cutoff(0))
    stopped = IncrementalDaily(spark, f"{tmp_path}/state")
    record = stopped._record

    def stop_at_commit(kind, *values):
        if kind == "commits":
            raise RuntimeError("stopped")
        record(kind, *values)

    monkeypatch.setattr(stopped, "_record", stop_at_commit)
    with pytest.raises(RuntimeError):
        stopped.run(staged, cutoff(5))
    job = IncrementalDaily(spark, f"{tmp_path}/state")
    job.run(staged, cutoff(9))
    assert daily(job.table()) == daily(rollups.finish(rollups.partials(staged, "day"), "day"))


def test_rebuilt_year_without_readings_is_empty(spark, staged, tmp_path):
    location = f"{tmp_path}/by-year"
    assert rebuild_year(staged, 2024, location).count() == 2
    assert rebuild_year(staged.where("false"), 2024, location).count() == 0


def test_load_shapes_are_worked_out_once(spark, tmp_path):
    """Clustering reads the shapes in many passes, so all of them read the stored copy."""
    rows = [reading(meter, "2024/01/01", f"{h:02d}:00:00", 100 + 50 * (h == 3 * meter), 0) for meter in range(1, 7) for h in range(24)]
    assigned = products.load_profile_clusters(spark, write_tables(str(tmp_path / "tables"), rows))
    assert assigned.count() == 6 and all("/daily_shapes/" in f for f in assigned.inputFiles())
