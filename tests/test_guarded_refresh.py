"""Failed relations and those that rest on them keep their earlier version. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import quality, staging
from sunledger.plans import guarded
from sunledger.sources import StoredTables, scan_readings

from .conftest import write_tables, yearly


def tables(folder, demand, rates, days=("2024/01/01", "2024/01/02")):
    rows = [(1, "AR01", day, t, demand, 1, 10, dt.datetime(2024, 2, 1)) for day in days for t in ("00:00:00", "10:00:00", "10:00:00")]
    return write_tables(str(folder), rows, rates=yearly(rates, "industrial"), factors=yearly([(2024, 0.5)], "gridmain"))


def test_failures_go_no_further(spark, tmp_path, monkeypatch):
    refresh = lambda folder: {r.relation: tuple(r[1:]) for r in guarded.guarded_refresh(spark, folder, str(tmp_path / "out")).collect()}
    energy = lambda name, column: [r[0] for r in guarded.release_tables(spark, str(tmp_path / "out")).table(name).select(column).collect()]
    good = tables(tmp_path / "good", 12, [(2024, 20.0)])
    first = refresh(good)
    assert set(first) == set(guarded.READS) and {r[0] for r in first.values()} == {"released"}
    assert first["readings_fact"][1] == 4 and energy("rollup_daily", "demand_energy_mwh") == [2.0, 2.0]

    # A repeated rate fails its check: the cost figures keep their earlier version, the rest moves on.
    second = refresh(tables(tmp_path / "repeated-rate", 24, [(2024, 20.0), (2024, 21.0)]))
    assert second["load_electricity_rates"] == ("failed", 2, 1)
    assert {name for name, r in second.items() if r[0] == "skipped"} == {"demand_supply_kpi", "executive_summary"}
    assert second["executive_summary"][1:] == (None, None)
    assert energy("rollup_daily", "demand_energy_mwh") == [4.0, 4.0] and energy("demand_supply_kpi", "demand_energy_mwh") == [2.0, 2.0]

    # A build that stops midway leaves every table readable.
    write = StoredTables.write

    def stop_at_peaks(self, name, df):
        if name == "peak_periods":
            raise RuntimeError("stopped")
        return write(self, name, df)

    monkeypatch.setattr(StoredTables, "write", stop_at_peaks)
    with pytest.raises(RuntimeError):
        refresh(tables(tmp_path / "stopped", 36, [(2024, 20.0)]))
    assert energy("rollup_daily", "demand_energy_mwh") == [6.0, 6.0] and energy("demand_supply_balance", "demand_energy_mwh") == [4.0, 4.0]


@pytest.fixture
def uneven(spark, tmp_path):
    """Staged readings of ten days; the first of each day came 40 times, the last time with another value."""
    rows = [(1, "AR01", f"2024/01/{day:02d}", "00:00:00", 10 + (n == 39), 1, 10, dt.datetime(2024, 2, 1, 0, n)) for day in range(1, 11) for n in range(40)]
    rows += [(1, "AR01", f"2024/01/{day:02d}", f"{hour:02d}:00:00", 20, 1, 5, dt.datetime(2024, 2, 1)) for day in range(1, 11) for hour in range(1, 24)]
    folder = write_tables(str(tmp_path / "uneven"), rows, rates=yearly([(2024, 20.0)], "industrial"), factors=yearly([(2024, 0.5)], "gridmain"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield folder, staging.stage_readings(scan_readings(spark, f"{folder}/power_readings.parquet"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_released_readings_keep_days_together(spark, tmp_path, uneven):
    guarded.guarded_refresh(spark, uneven[0], str(tmp_path / "out"))
    stored = guarded.release_tables(spark, str(tmp_path / "out")).table("stage_readings")
    assert stored.count() == 240
    assert stored.select("recorded_date", F.input_file_name()).distinct().count() == 10
