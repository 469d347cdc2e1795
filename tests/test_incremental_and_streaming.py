"""Incremental and streaming jobs: results equal the batch products, stops and replays are harmless.

The readings of the small odd table (nulls, repeats, late rows) are split into
arrival-ordered files, so jobs see them as separate deliveries.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sunledger.operators import rollups, staging
from sunledger.plans import products, refresh
from sunledger.sources import scan_readings, schemas

from .conftest import data_root


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def arrival_chunks(odd_dir):
    """The odd readings sorted by arrival and cut into three deliveries."""
    table = pq.read_table(os.path.join(odd_dir, "power_readings.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    n = table.num_rows
    bounds = [0, n // 3, 2 * n // 3, n]
    return [table.slice(bounds[k], bounds[k + 1] - bounds[k]) for k in range(3)]


def test_incremental_refresh_equals_daily_rollup_after_a_stopped_run(spark, odd_dir, tmp_path, monkeypatch):
    raw = scan_readings(spark, os.path.join(odd_dir, "power_readings.parquet"))
    staged = staging.stage_readings(raw)
    cutoffs = refresh.arrival_cutoffs(raw, parts=3)
    job = refresh.IncrementalDaily(spark, str(tmp_path / "incremental"))
    job.run(staged, cutoffs[0])

    # Stop the second run after its data is written but before it is committed.
    real_create = spark.createDataFrame

    def fail_on_commit(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(spark, "createDataFrame", fail_on_commit)
    with pytest.raises(RuntimeError):
        job.run(staged, cutoffs[1])
    monkeypatch.setattr(spark, "createDataFrame", real_create)
    assert job.last_cutoff() == cutoffs[0]

    job.run(staged, cutoffs[1])
    partial = sorted_rows(job.table())
    upto = staged.where(F.col("ingested_at") <= F.lit(cutoffs[1]).cast("timestamp"))
    assert partial == sorted_rows(rollups.rollup(upto, "day"))

    job.run(staged, cutoffs[2])
    assert sorted_rows(job.table()) == sorted_rows(rollups.rollup(staged, "day"))


def test_backfill_replaces_only_the_chosen_year(spark, odd_dir, tmp_path):
    staged = staging.stage_readings(scan_readings(spark, os.path.join(odd_dir, "power_readings.parquet")))
    location = str(tmp_path / "daily")
    daily = rollups.rollup(staged, "day").withColumn("year", F.year("recorded_date"))
    daily.write.partitionBy("year").parquet(location)
    before = {p: os.path.getmtime(os.path.join(location, p)) for p in os.listdir(location) if p.startswith("year=")}
    files_before = {p: sorted(os.listdir(os.path.join(location, p))) for p in before}
    rows = refresh.rebuild_year(staged, 2024, location)
    expected = rollups.rollup(staged, "day").where(F.year("recorded_date") == 2024)
    assert sorted_rows(rows) == sorted_rows(expected)
    for p in before:
        if p != "year=2024":
            assert sorted(os.listdir(os.path.join(location, p))) == files_before[p]


def test_full_refresh_twice_gives_identical_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "marts")
    first = refresh.full_refresh(spark, odd_dir, out)
    snapshot = {name: sorted_rows(spark.read.parquet(os.path.join(out, name))) for name in ("rollup_daily", "executive_summary", "demand_supply_kpi", "readings_fact", "rollup_30min")}
    second = refresh.full_refresh(spark, odd_dir, out)
    assert sorted_rows(first) == sorted_rows(second)
    for name, rows in snapshot.items():
        assert sorted_rows(spark.read.parquet(os.path.join(out, name))) == rows
    direct = {r["product"]: r["row_count"] for r in first.collect()}
    assert direct["rollup_daily"] == products.rollup_daily(spark, odd_dir).count()
