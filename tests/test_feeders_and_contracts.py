"""Hand-worked cases of the daily load factor of areas and the tariff history of meters."""

from datetime import date, datetime

import pytest

from sunledger.operators import areas, catalogue


def test_load_factor_takes_the_earliest_peak_and_leaves_out_missing_half_hours(spark):
    load = spark.createDataFrame(
        [
            ("A", datetime(2025, 1, 1, 0, 0), 2.0),
            ("A", datetime(2025, 1, 1, 9, 0), 1 / 3 + 1 / 3 + 10 / 3),
            ("A", datetime(2025, 1, 1, 20, 30), 4.0),
            ("A", datetime(2025, 1, 2, 0, 0), 0.0),
            ("B", datetime(2025, 1, 1, 0, 0), 0.1),
            ("B", datetime(2025, 1, 1, 0, 30), 0.1),
        ],
        "area_code string, period_start_at timestamp_ntz, total_demand_mw double",
    )
    got = {(r.area_code, r.recorded_date): r for r in areas.area_hourly_load_factor(load).collect()}
    first = got["A", date(2025, 1, 1)]
    assert (first.half_hours, first.peak_period_start_at) == (3, datetime(2025, 1, 1, 9, 0))
    assert first.load_factor == pytest.approx(10 / 3 / 4)
    assert got["A", date(2025, 1, 2)].load_factor is None
    assert got["B", date(2025, 1, 1)].load_factor == 1.0


def test_tariff_history_follows_contracts_and_service_dates(spark):
    meters = spark.createDataFrame(
        [(1, date(2025, 1, 1), date(2025, 1, 5)), (2, date(2025, 1, 9), None), (3, date(2025, 2, 1), None)],
        "meter_id long, commissioned_on date, decommissioned_on date",
    )
    # Made-up contracts; one category is padded with a full-width and a no-break space.
    contracts = spark.createDataFrame(
        [
            (1, date(2025, 1, 2), "\u3000Industrial\u00a0"),
            (1, date(2025, 1, 4), "residential"),
            (1, date(2025, 1, 6), "commercial"),
            (9, date(2025, 1, 1), "commercial"),
        ],
        "meter_id long, effective_from date, tariff_category string",
    )
    got = catalogue.meter_tariff_history(meters, contracts, date(2025, 1, 10)).orderBy("meter_id", "day").collect()
    assert [(r.meter_id, r.day.day, r.tariff_category) for r in got] == [
        (1, 1, None),
        (1, 2, "industrial"),
        (1, 3, "industrial"),
        (1, 4, "residential"),
        (1, 5, "residential"),
        (2, 9, None),
        (2, 10, None),
    ]
