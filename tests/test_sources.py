"""Lookup loading fails on nulls or repeated keys; readers apply the declared schemas."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sunledger.operators.balance import normalise_category
from sunledger.plans.refresh import full_refresh
from sunledger.sources import LookupValidationError, load_electricity_rates, scan_readings, validate_lookup

from .conftest import write_tables, yearly

SCHEMA = "fiscal_year int, rate_category string, rate double"


def test_valid_and_empty_lookups_pass(spark):
    # Made-up lookup rows for the test.
    ok = spark.createDataFrame([(2024, "a", 1.0), (2025, "a", 2.0), (2025, "b", 2.0)], SCHEMA)
    assert validate_lookup(ok, ["fiscal_year", "rate_category"], "rates") is ok
    validate_lookup(spark.createDataFrame([], SCHEMA), ["fiscal_year", "rate_category"], "rates")


@pytest.mark.parametrize(
    "rows, message",
    [
        ([(2024, "a", 1.0), (2024, "a", 1.0)], "repeated key"),
        ([(2024, "a", None)], "rate"),
        ([(None, "a", 1.0)], "fiscal_year"),
    ],
)
def test_broken_lookups_fail(spark, rows, message):
    with pytest.raises(LookupValidationError, match=message):
        validate_lookup(spark.createDataFrame(rows, SCHEMA), ["fiscal_year", "rate_category"], "rates")


def test_load_rates_checks_the_file(spark, tables_dir):
    rows = yearly([(2024, 27.0)], "industrial") + yearly([(2024, 28.0)], "industrial")
    folder = write_tables(tables_dir, [], [], rows)
    with pytest.raises(LookupValidationError):
        load_electricity_rates(spark, os.path.join(folder, "electricity_rates.parquet"))
    assert load_electricity_rates(spark, os.path.join(folder, "electricity_rates.parquet"), validate=False).count() == 2


def test_readings_schema(spark, tables_dir):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder = write_tables(tables_dir, [(1, "AR01", "2024/1/1", "00:00:00", 1, 2, 3, t)])
    raw = scan_readings(spark, os.path.join(folder, "power_readings.parquet"))
    assert [f.dataType.simpleString() for f in raw.schema] == ["bigint", "string", "string", "string", "bigint", "bigint", "bigint", "timestamp"]


def test_publish_to_catalog_table(spark, tables_dir):
    from sunledger.sources import publish_table

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    stored = publish_table(df, "sunledger_publish_check")
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "b")]
    again = publish_table(df.where("k = 1"), "sunledger_publish_check")
    assert again.count() == 1


def test_refresh_from_csv_lookups_into_a_database(spark, tables_dir):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    write_tables(tables_dir, [(1, "AR01", "2024/1/1", "00:00:00", 100, 20, 20, t)])
    # Made-up tariff and factor, as people keep them by hand.
    for name, columns, row in (
        ("rates", "fiscal_year,rate_category,electricity_rate_yen_per_kwh", "2024,industrial,27.5"),
        ("factors", "fiscal_year,provider,co2_factor_t_per_kwh", "2024,gridmain,0.0004"),
    ):
        with open(f"{tables_dir}/{name}.csv", "w") as f:
            f.write(f"{columns},valid_from,valid_to\n{row},2024-01-01,2024-12-31\n")
    spark.sql("create database if not exists sunledger_marts")
    locations = {"electricity_rates": f"{tables_dir}/rates.csv", "emission_factors": f"{tables_dir}/factors.csv"}
    for _ in range(2):
        counts = dict(map(tuple, full_refresh(spark, tables_dir, "sunledger_marts", locations=locations).collect()))
        assert counts["demand_supply_kpi"] == 1
    (row,) = spark.table("sunledger_marts.demand_supply_kpi").collect()
    assert row.electricity_rate_yen_per_kwh == 27.5


def test_categories_lose_white_space_of_any_script(spark):
    # Made-up category with full-width and non-breaking spaces.
    df = spark.createDataFrame([("\u3000Industrial\u00a0 ",)], "c string")
    assert df.select(normalise_category("c")).first()[0] == "industrial"
