"""Approximate aggregates within their error bounds; catalogue cleaning, validation and analytics."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from sunledger.operators import catalogue, staging
from sunledger.plans import products
from sunledger.sources import read_meters, scan_readings

from .conftest import data_root, write_tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def staged_of(spark, folder):
    return staging.stage_readings(scan_readings(spark, os.path.join(folder, "power_readings.parquet")))


def test_approx_reporting_meters_within_bound(spark, sf001):
    got = products.approx_reporting_meters_daily(spark, sf001)
    exact = staged_of(spark, sf001).groupBy("area_code", F.to_date("recorded_date").alias("recorded_date")).agg(
        F.countDistinct("meter_id").alias("m"), F.count(F.lit(1)).alias("n")
    )
    rows = got.join(exact, ["area_code", "recorded_date"]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.rows == r.n
        assert abs(r.approx_meters - r.m) <= max(1, 0.05 * r.m)


def _rank_ok(values, estimate, q):
    """The estimate is a value of the group whose rank can be within 1% of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate) + 1
    hi = n - values[::-1].index(estimate)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return lo - slack <= target <= hi + slack


def test_approx_demand_quantiles_within_rank_error(spark, sf001):
    got = products.approx_demand_quantiles_monthly(spark, sf001).collect()
    groups = (
        staged_of(spark, sf001)
        .groupBy("area_code", F.trunc(F.to_date("recorded_date"), "month").alias("month_start_date"))
        .agg(F.collect_list("demand_mw").alias("v"))
        .collect()
    )
    values = {(g.area_code, g.month_start_date): g.v for g in groups}
    for r in got:
        v = values[(r.area_code, r.month_start_date)]
        assert r.rows == len(v)
        for q, est in ((0.05, r.demand_p05), (0.5, r.demand_p50), (0.95, r.demand_p95)):
            assert _rank_ok(v, int(est), q)


def test_ingestion_lag_quantiles_within_rank_error(spark, sf001):
    got = products.ingestion_lag_quantiles(spark, sf001).collect()
    staged = staged_of(spark, sf001)
    # The session time zone is UTC, so this text parse reads the reading time as UTC.
    start = F.to_timestamp(F.concat_ws(" ", F.to_date("recorded_date").cast("string"), F.col("recorded_time")), "yyyy-MM-dd HH:mm:ss")
    lag = (F.unix_micros("ingested_at") - F.unix_micros(start)) / 1e6
    groups = (
        staged.groupBy("area_code", F.trunc(F.to_date("recorded_date"), "month").alias("month_start_date"))
        .agg(F.collect_list(lag).alias("v"))
        .collect()
    )
    values = {(g.area_code, g.month_start_date): g.v for g in groups}
    for r in got:
        v = values[(r.area_code, r.month_start_date)]
        for q, est in ((0.5, r.lag_p50_s), (0.95, r.lag_p95_s), (0.99, r.lag_p99_s)):
            assert _rank_ok(v, est, q)


def test_clean_catalogue_is_idempotent_and_quarantines_unknown(spark, tables_dir):
    # Made-up catalogue rows for the test: decomposed accents, padding, odd case, a stray category.
    meters = [
        (1, "AR01", "  Café   North  Feeder ", " Industrial ", 10, dt.date(2020, 1, 1), None),
        (2, "AR02", None, "COMMERCIAL ", None, dt.date(2020, 1, 1), None),
        (3, "AR03", "Plain", "agricultural", 5, dt.date(2020, 1, 1), dt.date(2023, 1, 1)),
    ]
    folder = write_tables(tables_dir, [], meters)
    cleaned = {r.meter_id: r for r in products.clean_meter_catalogue(spark, folder).collect()}
    assert set(cleaned) == {1, 2}
    assert cleaned[1].meter_label == "Café North Feeder" and cleaned[1].tariff_category == "industrial"
    assert cleaned[2].meter_label is None and cleaned[2].tariff_category == "commercial"
    quarantined = spark.table("meter_catalogue_quarantine").collect()
    assert [r.meter_id for r in quarantined] == [3]
    once, _ = catalogue.clean_meter_catalogue(read_meters(spark, os.path.join(folder, "meters.parquet")))
    twice, _ = catalogue.clean_meter_catalogue(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_quarantine_reasons_in_order(spark, tables_dir):
    # Made-up readings for the test, deliberately broken in each way the validation knows.
    rows = [
        (1, "AR01", "2024/01/05", "10:00:00", 1, 1, 100, T0),
        (1, "AR01", None, "10:00:00", 1, 1, 100, T0),
        (1, "AR01", "2024/02/30", "10:00:00", 1, 1, 100, T0),
        (1, "AR01", "2024-01-05", "10:00:00", 1, 1, 100, T0),
        (1, "AR01", "2024/01/05", "10:03:00", 1, 1, 100, T0),
        (1, "AR01", "2024/01/05", "24:00:00", 1, 1, 100, T0),
        (9, "AR01", "2024/1/5", "10:05:00", 1, 1, 100, T0),
        (9, "AR01", "2024/1/5", "10:05:00", 1, 1, 100, T0),
    ]
    meters = [(1, "AR01", "m", "industrial", 1, dt.date(2020, 1, 1), None)]
    folder = write_tables(tables_dir, rows, meters)
    got = sorted(((r.date, r.time, r.reason) for r in products.quarantine_invalid_readings(spark, folder).collect()), key=repr)
    assert got == sorted(
        [
            (None, "10:00:00", "missing_field"),
            ("2024/02/30", "10:00:00", "bad_date"),
            ("2024-01-05", "10:00:00", "bad_date"),
            ("2024/01/05", "10:03:00", "bad_time"),
            ("2024/01/05", "24:00:00", "bad_time"),
            ("2024/1/5", "10:05:00", "unknown_meter"),
            ("2024/1/5", "10:05:00", "unknown_meter"),
        ],
        key=repr,
    )
    assert spark.table("staged_fact").count() == 1


def _synthetic_days(meter, days, shape, start=dt.date(2024, 1, 1)):
    """Made-up full days of readings for one meter, demand given by ``shape(hour, day)``."""
    rows = []
    for k in range(days):
        day = start + dt.timedelta(days=k)
        for slot in range(288):
            h = slot // 12
            rows.append((meter, "AR01", day.strftime("%Y/%m/%d"), f"{h:02d}:{slot % 12 * 5:02d}:00", shape(h, day), 0, 0, T0))
    return rows


def test_solar_anomaly_flags_a_dark_day(spark, tables_dir):
    def row(meter, day, h, solar):
        return (meter, "AR01", day.strftime("%Y/%m/%d"), f"{h:02d}:00:00", 500, solar, 0, T0)

    # Made-up sunny days for three meters; meter 3 has one dark day.
    rows = []
    for meter in (1, 2, 3):
        for k in range(5):
            day = dt.date(2024, 6, 1) + dt.timedelta(days=k)
            for h in range(6, 19):
                dark = meter == 3 and k == 2
                rows.append(row(meter, day, h, 5 if dark else 100))
    meters = [(m, "AR01", "m", "industrial", 200, dt.date(2020, 1, 1), None) for m in (1, 2, 3)]
    folder = write_tables(tables_dir, rows, meters)
    flagged = {(r.meter_id, r.recorded_date) for r in products.solar_output_anomalies(spark, folder).where("is_anomaly").collect()}
    assert flagged == {(3, dt.date(2024, 6, 3))}
