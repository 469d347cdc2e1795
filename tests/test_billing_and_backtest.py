"""Supply bills by hand-worked contracts, and the backtest of forecasts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from sunledger.operators import billing

from .conftest import FACTORS_SCHEMA, RATES_SCHEMA, yearly

DAY = dt.date


def test_days_are_billed_by_the_contract_in_force(spark):
    contracts = [(1, DAY(2024, 1, 2), " Residential ", "gridmain"), (1, DAY(2024, 1, 4), "industrial", " GreenMix"), (2, DAY(2024, 1, 1), "unheard", "gridmain"), (3, DAY(2024, 1, 1), "industrial", "unheard")]
    readings = [(m, dt.datetime(2024, 1, d), 12 * d, 0) for m in (1, 2, 3, 4) for d in (1, 2, 3, 4)] + [(1, dt.datetime(2024, 2, 1), 12, 12)]
    rates = [*yearly([(2024, 10.0)], "residential"), *yearly([(2024, 20.0)], "industrial"), (2024, "industrial", 30.0, DAY(2024, 2, 1), DAY(2024, 12, 31))]
    factors = [*yearly([(2024, 0.0005)], "gridmain"), *yearly([(2024, 0.0001)], "greenmix")]
    priced = billing.price_days(
        spark.createDataFrame(readings, "meter_id long, recorded_date timestamp_ntz, demand_mw long, solar_mw long"),
        spark.createDataFrame(contracts, "meter_id long, effective_from date, tariff_category string, provider string"),
        spark.createDataFrame(rates, ", ".join(f"{n} {t}" for n, t in zip(RATES_SCHEMA.names, ("int", "string", "double", "date", "date")))),
        spark.createDataFrame(factors, ", ".join(f"{n} {t}" for n, t in zip(FACTORS_SCHEMA.names, ("int", "string", "double", "date", "date")))),
    ).persist()
    january, february = DAY(2024, 1, 1), DAY(2024, 2, 1)
    assert sorted(map(tuple, billing.monthly_bills(priced).collect())) == [
        (1, january, "industrial", "greenmix", 1, 4.0, 800_000.0, 4.0),
        (1, january, "residential", "gridmain", 2, 5.0, 500_000.0, 25.0),
        (1, february, "industrial", "greenmix", 1, 1.0, 300_000.0, 0.0),  # the later rate, and all demand met by solar
        (3, january, "industrial", "unheard", 4, 10.0, 2_000_000.0, None),
    ]
    missed = [(r.meter_id, r.recorded_date.day, r.reason) for r in billing.unbilled_days(priced).collect()]
    assert sorted(missed) == [(1, 1, "no contract"), *[(2, d, "no rate") for d in (1, 2, 3, 4)], *[(4, d, "no contract") for d in (1, 2, 3, 4)]]
