"""Invariants at sf0.01: results do not depend on session time zone or partitioning,
statistics are ordered, running totals end at the year's total, grains reconcile."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sunledger.plans import products

from .conftest import data_root

TIME_SENSITIVE = (
    "rollup_30min",
    "rollup_hourly",
    "late_arrival_report",
    "source_freshness",
    "solar_surplus_intervals",
    "system_daily_peak",
    "ytd_vs_previous_year",
)


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_session_time_zone_changes_nothing(spark, sf001, name):
    job = getattr(products, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(job(spark, sf001))
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(job(spark, sf001)) == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_partition_count_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(getattr(products, p)(spark, sf001)) for p in ("rollup_daily", "executive_summary", "meter_coverage_ranking")])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["rollup_30min", "rollup_hourly", "rollup_daily", "rollup_weekly", "rollup_monthly"])
def test_rollup_statistics_and_running_totals(spark, sf001, name):
    df = getattr(products, name)(spark, sf001)
    key = df.columns[1]
    bad = df.where(
        (F.col("min_demand_mw") > F.col("avg_demand_mw"))
        | (F.col("avg_demand_mw") > F.col("max_demand_mw"))
        | (F.col("min_solar_mw") > F.col("avg_solar_mw"))
        | (F.col("avg_solar_mw") > F.col("max_solar_mw"))
    )
    assert bad.count() == 0
    totals = defaultdict(float)
    last = {}
    for r in df.orderBy("meter_id", key).collect():
        year = r[key].year
        totals[(r.meter_id, year)] += r.demand_energy_mwh
        last[(r.meter_id, year)] = r.cumulative_demand_energy_mwh
    for k, total in totals.items():
        assert math.isclose(last[k], total, rel_tol=1e-9)


def test_grains_reconcile(spark, sf001):
    rec = products.energy_grain_reconciliation(spark, sf001)
    assert rec.where(~F.col("grains_agree")).count() == 0
    daily_records = products.rollup_daily(spark, sf001).agg(F.sum("record_count")).first()[0]
    assert rec.agg(F.sum("records_daily")).first()[0] == daily_records == products.stage_readings(spark, sf001).count()


def test_area_days_sum_to_meter_days(spark, sf001):
    area = products.area_daily_balance(spark, sf001).groupBy("recorded_date").agg(F.sum("demand_energy_mwh").alias("a"))
    meters = products.rollup_daily(spark, sf001).groupBy("recorded_date").agg(F.sum("demand_energy_mwh").alias("m"))
    for r in area.join(meters, "recorded_date", "full_outer").collect():
        assert r.a is not None and r.m is not None and math.isclose(r.a, r.m, rel_tol=1e-9)


def test_shares_sum_to_one_hundred(spark, sf001):
    shares = products.meter_share_at_system_peak(spark, sf001).groupBy("recorded_date").agg(F.sum("share_pct").alias("s"))
    for r in shares.collect():
        assert r.s is None or math.isclose(r.s, 100.0, rel_tol=1e-9)
