"""Reports over a handful of readings, with every figure worked out by hand. All rows are made up for the tests.

Summed demand over 12 is energy, an energy unit is 10,000 kWh, and industrial power costs 20 yen a kWh.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sunledger.functions.labels import WINTER
from sunledger.plans import products

from .conftest import write_tables, yearly

BEFORE, MON, SAT, FEB = dt.date(2023, 1, 2), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 2, 1)
JAN, JAN_BEFORE = dt.date(2024, 1, 1), dt.date(2023, 1, 1)
SINCE = dt.date(2022, 1, 1)


def at(day, hour, minute=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def reading(meter, day, time, demand, solar, ratio=0, arrived=None):
    return (meter, "A", f"{day:%Y/%m/%d}", time, demand, solar, ratio, at(arrived or day, 23).replace(tzinfo=dt.timezone.utc))


READINGS = [
    reading(1, BEFORE, "00:00:00", 12, 0),
    reading(1, MON, "10:00:00", 24, 12, 50),
    reading(1, MON, "10:05:00", 48, 12, 25),
    reading(1, MON, "11:00:00", None, 0),
    reading(1, MON, "20:00:00", 12, 0),
    reading(1, SAT, "10:00:00", 120, 60, 49),  # a wrong ratio
    reading(1, FEB, "10:00:00", 60, 60, 100, dt.date(2024, 2, 4)),  # three days late
    reading(2, MON, "10:00:00", 12, 24, 200),
    reading(2, MON, "10:00:00", 12, 24, 200),  # sent again
    reading(2, MON, "10:00:00", 36, 24, 66, dt.date(2024, 1, 2)),  # corrected
    reading(9, MON, "10:30:00", 12, 0),  # not in the catalogue
]
METERS = [(1, "A", "one", "industrial", 24, SINCE, None), (2, "A", "two", " Residential ", None, SINCE, None), (3, "B", "three", "commercial", 12, SINCE, None)]


def hours(**means):
    return tuple(means.get(f"h{hour:02d}") for hour in range(24))


EXPECTED = {
    "kpi_by_tariff_category": [
        (1, MON, "industrial", 20, 0.0005, 1_400_000, 400_000, 25, 10),
        (1, SAT, "industrial", 20, 0.0005, 2_000_000, 1_000_000, 25, 25),
        (1, FEB, "industrial", 20, 0.0005, 1_000_000, 1_000_000, 0, 25),
        (2, MON, "residential", 30, 0.0005, 1_500_000, 1_800_000, -5, 30),
    ],
    "effective_dated_kpi": [
        (1, MON, 7, 2, 5, 20, 0.0005, 1_400_000, 400_000, 25, 10),
        (1, SAT, 10, 5, 5, 20, 0.0005, 2_000_000, 1_000_000, 25, 25),
        (1, FEB, 5, 5, 0, 20, 0.0005, 1_000_000, 1_000_000, 0, 25),
        (2, MON, 5, 6, -1, 20, 0.0005, 1_000_000, 1_200_000, -5, 30),
        (9, MON, 1, 0, 1, 20, 0.0005, 200_000, 0, 5, 0),
    ],
    "area_load_30min": [
        ("A", at(BEFORE, 0), 12, 0, 1, 1, 0),
        ("A", at(MON, 10), 36 + 20, 12 + 24, 2, 11, 8),
        ("A", at(MON, 10, 30), 12, 0, 1, 1, 0),
        ("A", at(MON, 20), 12, 0, 1, 1, 0),
        ("A", at(SAT, 10), 120, 60, 1, 10, 5),
        ("A", at(FEB, 10), 60, 60, 1, 5, 5),
    ],
    "area_monthly_report": [
        ("A", JAN_BEFORE, 1, 0, 0, 1, 1, None, None, None, None),
        ("A", JAN, 23, 13, 56.52, 2, 3, 4_600_000, 2_600_000, 50, 65),
        ("A", FEB, 5, 5, 100, 1, 1, 1_000_000, 1_000_000, 0, 25),
    ],
    "net_load_duck_curve": [
        ("A", JAN_BEFORE, 0, 12, 0, 12, 1, True),
        ("A", JAN, 10, 264 / 7, 156 / 7, 108 / 7, 7, False),
        ("A", JAN, 20, 12, 0, 12, 1, True),
        ("A", FEB, 10, 60, 60, 0, 1, True),
    ],
    "seasonal_hour_profile": [
        (1, WINTER, False, 0, 12, 0, 1),
        (1, WINTER, False, 10, (36 + 60) / 2, (12 + 60) / 2, 2),
        (1, WINTER, False, 20, 12, 0, 1),
        (1, WINTER, True, 10, 120, 60, 1),
        (2, WINTER, False, 10, 20, 24, 1),
        (9, WINTER, False, 10, 12, 0, 1),
    ],
    "hourly_profile_pivot": [
        (1, BEFORE, *hours(h00=12)),
        (1, MON, *hours(h10=36, h20=12)),
        (1, SAT, *hours(h10=120)),
        (1, FEB, *hours(h10=60)),
        (2, MON, *hours(h10=20)),
        (9, MON, *hours(h10=12)),
    ],
    "weekday_weekend_comparison": [
        (1, JAN_BEFORE, 1, None, 1, 0, None),
        (1, JAN, 7, 10, 1, 1, 10 / 7),
        (1, FEB, 5, None, 1, 0, None),
        (2, JAN, 5, None, 1, 0, None),
        (9, JAN, 1, None, 1, 0, None),
    ],
    "month_over_month_change": [
        (1, JAN_BEFORE, 1, 0, None, None, None, None),
        (1, JAN, 17, 7, None, None, None, None),  # December is missing
        (1, FEB, 5, 5, 17, 7, -70.59, -28.57),
        (2, JAN, 5, 6, None, None, None, None),
        (9, JAN, 1, 0, None, None, None, None),
    ],
    "rolling_7day_energy": [(1, BEFORE, 1, 0, 1), (1, MON, 7, 2, 1), (1, SAT, 17, 7, 2), (1, FEB, 5, 5, 1), (2, MON, 5, 6, 1), (9, MON, 1, 0, 1)],
    "ytd_vs_previous_year": [
        (1, BEFORE, 1, None, None),
        (1, MON, 7, None, None),  # last year's first day is the second of January
        (1, SAT, 17, 1, 1600),
        (1, FEB, 22, 1, 2100),
        (2, MON, 5, None, None),
        (9, MON, 1, None, None),
    ],
    "annual_meter_summary": [
        (1, 2023, 1, 0, 1, 1, 12, BEFORE, 0, None, None),
        (1, 2024, 22, 12, 5, 3, 120, SAT, 54.55, 4_400_000, 50),
        (2, 2024, 5, 6, 3, 1, 36, MON, 120, 1_000_000, -5),
        (9, 2024, 1, 0, 1, 1, 12, MON, 0, 200_000, 5),
    ],
    "top_peak_days": [(1, 2023, 1, BEFORE, 12, 1), (1, 2024, 1, SAT, 120, 10), (1, 2024, 2, FEB, 60, 5), (1, 2024, 3, MON, 48, 7), (2, 2024, 1, MON, 36, 5), (9, 2024, 1, MON, 12, 1)],
    "daily_load_factor": [(1, BEFORE, 12, 12, 1), (1, MON, 28, 48, 28 / 48), (1, SAT, 120, 120, 1), (1, FEB, 60, 60, 1), (2, MON, 20, 36, 20 / 36), (9, MON, 12, 12, 1)],
    # Months 36, 48 and 49 since January 2020, with energies of 1, 17 and 5.
    "monthly_demand_trend": [(1, 3, 23 / 3, 116 / 157, 23 / 3 - 116 / 157 * 133 / 3), (2, 1, 5, None, None), (9, 1, 1, None, None)],
    "solar_capacity_factor_monthly": [(1, JAN_BEFORE, 24, 0, 1 / 12, 0), (1, JAN, 24, 7, 4 / 12, 87.5), (1, FEB, 24, 5, 1 / 12, 250)],
    "meter_activity_summary": [(1, True, BEFORE, FEB, 4, 6, 1.01), (2, True, MON, MON, 1, 3, 100), (3, True, None, None, 0, 0, None), (9, False, MON, MON, 1, 1, 100)],
    "meter_coverage_ranking": [("A", 2023, 1, 1, 0, 0, 1), ("A", 2024, 2, 5, 6, 120, 1), ("A", 2024, 1, 22, 12, 54.55, 2), ("A", 2024, 9, 1, 0, 0, 3)],
    "late_arrival_report": [
        (1, JAN_BEFORE, 1, 0, 23 - 1 / 12),
        (1, JAN, 4, 0, 13 - 1 / 12),
        (1, FEB, 1, 1, 72 + 13 - 1 / 12),
        (2, JAN, 3, 0, 24 + 13 - 1 / 12),
        (9, JAN, 1, 0, 12.5 - 1 / 12),
    ],
    "check_not_null_readings": [(name, int(name == "demand"), name != "demand") for name in ("meter_id", "area_code", "date", "time", "demand", "solar", "solar_ratio", "ingested_at")],
    "duplicate_reading_report": [(2, at(MON, 0), "10:00:00", 3, 2, True, at(MON, 23), at(dt.date(2024, 1, 2), 23))],
    "solar_ratio_mismatch": [(1, at(SAT, 0), "10:00:00", 120, 60, 49, 50)],
    "unregistered_meter_readings": [(9, 1, MON, MON)],
    "idle_meters": [(3, "B", SINCE)],
    # The first day's solar covers 96 / 156 of demand, the second's half.
    "system_executive_summary": [
        (JAN_BEFORE, 2023, 1, 12, 0, 1, 0, 0, 1, None, 1, None, None, None, None),
        (JAN, 2024, 1, (156 / 7 + 120) / 2, (96 / 7 + 60) / 2, 23, 13, (61.54 + 50) / 2, 5, None, 2, 4_600_000, 2_600_000, 50, 65),
        (FEB, 2024, 2, 60, 60, 5, 5, 100, 0, None, 1, 1_000_000, 1_000_000, 0, 25),
    ],
}


@pytest.fixture(scope="module")
def worked_tables(tmp_path_factory):
    rates = [*yearly([(2024, 20.0)], "industrial"), *yearly([(2024, 30.0)], "residential")]
    return write_tables(str(tmp_path_factory.mktemp("worked")), READINGS, METERS, rates, yearly([(2024, 0.0005)], "gridmain"))


def sort_key(row):
    return [f"{float(value):.4f}" if isinstance(value, (int, float)) else str(value) for value in row]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_holds_the_worked_figures(spark, worked_tables, name):
    rows = sorted(map(tuple, getattr(products, name)(spark, worked_tables).collect()), key=sort_key)
    expected = sorted(EXPECTED[name], key=sort_key)
    assert len(rows) == len(expected)
    for row, wanted in zip(rows, expected):
        # Times are compared as they are.
        assert row == tuple(pytest.approx(value) if isinstance(value, float) else value for value in wanted)
