"""Edge cases on a 15-row table whose expected values are worked out by hand.

The rows cover a year without tariffs, zero solar, a Sunday, a week spanning New
Year, running totals restarting, both ends of a half hour, a tied demand peak, zero
demand and one row per kind of missing field.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.plans import products, refresh

from .conftest import write_tables, yearly

D = dt.date

# Made-up readings for the test.
FIXTURE = [
    ("2021/01/15", "12:00:00", 3000, 600, 20),
    ("2022/01/15", "12:00:00", 3600, 0, 0),
    ("2023/01/15", "12:00:00", 3600, 1200, 33),
    ("2024/12/31", "23:55:00", 2400, 0, 0),
    ("2025/01/01", "00:00:00", 2400, 0, 0),
    ("2025/01/01", "12:25:00", 3000, 600, 20),
    ("2025/01/01", "12:30:00", 3600, 1200, 33),
    ("2025/01/01", "18:00:00", 4200, 0, 0),
    ("2025/01/01", "19:00:00", 4200, 0, 0),
    ("2025/01/02", "03:00:00", 0, 0, 0),
    (None, "03:05:00", 3000, 0, 0),
    ("2025/01/02", None, 3000, 0, 0),
    ("2025/01/02", "03:10:00", None, 0, 0),
    ("2025/01/02", "03:15:00", 3000, None, 0),
    ("2025/01/02", "03:20:00", 3000, 0, None),
]
RATES = yearly([(2022, 27.0), (2023, 29.0), (2024, 30.0), (2025, 31.0), (2026, 31.0)], "industrial")
FACTORS = yearly([(2022, 0.000457), (2023, 0.000453), (2024, 0.000441), (2025, 0.000441), (2026, 0.000441)], "gridmain")
ARRIVED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def readings(rows, meter_id=1, area="AR01"):
    return [(meter_id, area, d, t, dem, sol, r, ARRIVED) for d, t, dem, sol, r in rows]


def meters(*ids):
    return [(m, "AR01", f"meter {m}", "industrial", 100, D(2020, 1, 1), None) for m in ids]


@pytest.fixture
def golden(tables_dir):
    return write_tables(tables_dir, readings(FIXTURE), meters(1), RATES, FACTORS)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_row_counts(spark, golden):
    expected = {
        "stage_readings": 10,
        "readings_fact": 10,
        "rollup_30min": 10,
        "rollup_hourly": 9,
        "daily_profile": 9,
        "rollup_daily": 6,
        "date_dimension": 6,
        "time_of_day_dimension": 6,
        "peak_periods": 6,
        "demand_supply_balance": 6,
        "rollup_monthly": 5,
        "solar_year_over_year": 5,
        "demand_supply_kpi": 5,
        "executive_summary": 5,
        "rollup_weekly": 4,
        "available_dates": 7,
    }
    got = {name: getattr(products, name)(spark, golden).count() for name in expected}
    assert got == expected
    counts = {r["product"]: r["row_count"] for r in refresh.full_refresh(spark, golden).collect()}
    assert all(counts[k] == v for k, v in expected.items() if k in counts)


def test_daily_energy_running_totals_and_coverage(spark, golden):
    daily = by_key(products.rollup_daily(spark, golden), "recorded_date")
    assert {d: (r.demand_energy_mwh, r.solar_energy_mwh, r.cumulative_demand_energy_mwh) for d, r in daily.items()} == {
        D(2021, 1, 15): (250.0, 50.0, 250.0),
        D(2022, 1, 15): (300.0, 0.0, 300.0),
        D(2023, 1, 15): (300.0, 100.0, 300.0),
        D(2024, 12, 31): (200.0, 0.0, 200.0),
        D(2025, 1, 1): (1450.0, 150.0, 1450.0),
        D(2025, 1, 2): (0.0, 0.0, 1450.0),
    }
    balance = by_key(products.demand_supply_balance(spark, golden), "recorded_date")
    assert {d: r.solar_coverage_pct for d, r in balance.items()} == {
        D(2021, 1, 15): 20.0,
        D(2022, 1, 15): 0.0,
        D(2023, 1, 15): 33.33,
        D(2024, 12, 31): 0.0,
        D(2025, 1, 1): 10.34,
        D(2025, 1, 2): 0.0,
    }
    assert balance[D(2025, 1, 1)].peak_gap_hours == 6
    dates = by_key(products.date_dimension(spark, golden), "date_key")
    assert {d: r.day_of_week for d, r in dates.items()} == {
        D(2021, 1, 15): 5,
        D(2022, 1, 15): 6,
        D(2023, 1, 15): 0,
        D(2024, 12, 31): 2,
        D(2025, 1, 1): 3,
        D(2025, 1, 2): 4,
    }
    new_year = dates[D(2024, 12, 31)]
    assert (new_year.year, new_year.week_of_year, new_year.month_name, new_year.day_name) == (2024, 1, "Dec", "Tue")
    assert dates[D(2022, 1, 15)].is_weekend and dates[D(2023, 1, 15)].is_weekend
    assert dates[D(2023, 1, 15)].season == "冬"


def test_kpi_values(spark, golden):
    kpi = by_key(products.demand_supply_kpi(spark, golden), "recorded_date")
    got = {
        d: (r.estimated_demand_cost_yen, r.solar_cost_saving_yen, r.grid_co2_emission_t, r.solar_co2_avoided_t)
        for d, r in kpi.items()
    }
    assert got == {
        D(2022, 1, 15): (81_000_000.0, 0.0, 1371.0, 0.0),
        D(2023, 1, 15): (87_000_000.0, 29_000_000.0, 906.0, 453.0),
        D(2024, 12, 31): (60_000_000.0, 0.0, 882.0, 0.0),
        D(2025, 1, 1): (449_500_000.0, 46_500_000.0, 5733.0, 661.5),
        D(2025, 1, 2): (0.0, 0.0, 0.0, 0.0),
    }


def test_growth_against_previous_observed_year(spark, golden):
    yoy = by_key(products.solar_year_over_year(spark, golden), "month_start_date")
    got = {
        m: (r.solar_energy_mwh, r.prev_year_solar_energy_mwh, r.yoy_solar_change_pct, r.avg_daily_record_count)
        for m, r in yoy.items()
    }
    assert got == {
        D(2021, 1, 1): (50.0, None, None, 1.0),
        D(2022, 1, 1): (0.0, 50.0, -100.0, 1.0),
        D(2023, 1, 1): (100.0, 0.0, None, 1.0),
        D(2024, 12, 1): (0.0, None, None, 1.0),
        D(2025, 1, 1): (150.0, 100.0, 50.0, 3.0),
    }


def test_week_spanning_new_year_and_half_hour_edges(spark, golden):
    weekly = by_key(products.rollup_weekly(spark, golden), "week_start_date")
    week = weekly[D(2024, 12, 30)]
    assert (week.record_count, week.demand_energy_mwh, week.solar_energy_mwh) == (7, 1650.0, 150.0)
    assert all(k.year <= 2024 for k in weekly)
    halves = by_key(products.rollup_30min(spark, golden), "period_start_at")
    assert halves[dt.datetime(2025, 1, 1, 12, 0)].record_count == 1
    assert halves[dt.datetime(2025, 1, 1, 12, 30)].record_count == 1


def test_peaks_take_earliest_hour_on_ties(spark, golden):
    peaks = by_key(products.peak_periods(spark, golden), "recorded_date")
    p = peaks[D(2025, 1, 1)]
    assert (p.peak_demand_hour, p.peak_demand_mw, p.peak_solar_hour, p.peak_solar_mw, p.min_demand_hour, p.min_demand_mw) == (
        18,
        4200.0,
        12,
        900.0,
        0,
        2400.0,
    )
    zero = peaks[D(2025, 1, 2)]
    assert zero.peak_solar_hour == 3 and zero.peak_solar_mw == 0.0


def test_executive_summary_means_of_daily_means(spark, golden):
    summary = by_key(products.executive_summary(spark, golden), "month_start_date")
    jan = summary[D(2025, 1, 1)]
    assert (jan.avg_demand_mw, jan.avg_solar_mw, jan.avg_solar_coverage_pct, jan.avg_energy_gap_mwh, jan.operating_days) == (
        1740.0,
        180.0,
        5.17,
        650.0,
        2,
    )
    assert jan.yoy_solar_change_pct == 50.0
    no_tariff = summary[D(2021, 1, 1)]
    assert no_tariff.total_estimated_demand_cost_yen is None and no_tariff.total_grid_co2_emission_t is None
    monthly = by_key(products.rollup_monthly(spark, golden), "month_start_date")
    assert (monthly[D(2025, 1, 1)].avg_demand_mw, monthly[D(2025, 1, 1)].avg_solar_mw) == (2900.0, 300.0)


def test_declared_checks_fail_exactly_on_missing_tariff_totals(spark, golden):
    checks = refresh.mart_quality_checks(spark, golden)
    failed = {(r.relation, r.check, r.columns, r.failures) for r in checks.where(~F.col("passed")).collect()}
    assert failed == {
        ("executive_summary", "not_null", c, 1)
        for c in (
            "total_estimated_demand_cost_yen",
            "total_solar_cost_saving_yen",
            "total_grid_co2_emission_t",
            "total_solar_co2_avoided_t",
        )
    }


@pytest.mark.parametrize(
    "as_of, status",
    [("2025-01-02 12:00:00", "pass"), ("2025-01-03 12:00:00", "warn"), ("2025-01-04 12:00:00", "error")],
)
def test_freshness_limits(spark, golden, as_of, status):
    row = products.source_freshness(spark, golden, as_of).collect()[0]
    assert row.max_loaded_at == dt.datetime(2025, 1, 2) and row.status == status


def test_available_dates_keep_null_and_sort_as_text(spark, golden):
    dates = [r.date for r in products.available_dates(spark, golden).collect()]
    assert dates == ["2021/01/15", "2022/01/15", "2023/01/15", "2024/12/31", "2025/01/01", "2025/01/02", None]


def test_repeated_reading_counts_twice_and_fails_unique_key(spark, tables_dir):
    rows = FIXTURE + [("2023/01/15", "12:00:00", 3600, 1200, 33)]
    folder = write_tables(tables_dir, readings(rows), meters(1), RATES, FACTORS)
    daily = by_key(products.rollup_daily(spark, folder), "recorded_date")
    assert daily[D(2023, 1, 15)].demand_energy_mwh == 600.0
    assert products.check_unique_reading_key(spark, folder).count() == 1
    failed = {(r.relation, r.check) for r in refresh.mart_quality_checks(spark, folder).where(~F.col("passed")).collect()}
    assert ("stage_readings", "unique") in failed and ("readings_fact", "unique") in failed


def test_solar_above_demand_gives_coverage_over_100_and_negative_gap(spark, tables_dir):
    rows = [("2024/06/01", "12:00:00", 1000, 1500, 150)]
    folder = write_tables(tables_dir, readings(rows), meters(1), RATES, FACTORS)
    b = products.demand_supply_balance(spark, folder).collect()[0]
    assert b.solar_coverage_pct == 150.0 and b.energy_gap_mwh < 0
    k = products.demand_supply_kpi(spark, folder).collect()[0]
    assert k.grid_co2_emission_t < 0


def test_impossible_date_fails_staging(spark, tables_dir):
    folder = write_tables(tables_dir, readings(FIXTURE + [("2024/02/30", "12:00:00", 1, 1, 100)]), meters(1), RATES, FACTORS)
    with pytest.raises(Exception, match="2024/02/30|FEBRUARY 30|impossible"):
        products.rollup_daily(spark, folder).collect()


def test_unpadded_and_padded_dates_are_one_day(spark, tables_dir):
    rows = [("2024/3/7", "10:00:00", 100, 0, 0), ("2024/03/07", "10:05:00", 200, 0, 0)]
    folder = write_tables(tables_dir, readings(rows), meters(1), RATES, FACTORS)
    daily = products.rollup_daily(spark, folder).collect()
    assert len(daily) == 1 and daily[0].record_count == 2
    assert products.available_dates(spark, folder).count() == 2


def test_every_hour_gives_full_time_dimension(spark, tables_dir):
    rows = [("2024/06/01", f"{h:02d}:00:00", 100, 0, 0) for h in range(24)]
    folder = write_tables(tables_dir, readings(rows), meters(1), RATES, FACTORS)
    hours = products.time_of_day_dimension(spark, folder).collect()
    assert len(hours) == 24
    assert sum(h.is_peak_hour for h in hours) == 12
    assert sum(h.is_solar_hour for h in hours) == 13
    assert sum(h.time_slot_label == "夜" for h in hours) == 10


def test_two_series_give_the_same_results(spark, tables_dir):
    folder = write_tables(tables_dir, readings(FIXTURE, 1) + readings(FIXTURE, 2), meters(1, 2), RATES, FACTORS)
    summary = products.executive_summary(spark, folder)
    one = sorted(tuple(r)[1:] for r in summary.where("meter_id = 1").collect())
    two = sorted(tuple(r)[1:] for r in summary.where("meter_id = 2").collect())
    assert one == two and len(one) == 5


def test_empty_input_keeps_schemas(spark, tables_dir):
    folder = write_tables(tables_dir, [], meters(1), RATES, FACTORS)
    for name in ("rollup_daily", "rollup_30min", "demand_supply_balance", "executive_summary", "peak_periods"):
        df = getattr(products, name)(spark, folder)
        assert df.count() == 0 and df.columns
