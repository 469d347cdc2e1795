"""Releases of marts into a catalog database. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sunledger import sources
from sunledger.operators.releases import compare_versions
from sunledger.plans.release import Environment, FailedChecks, release_marts

from .conftest import write_tables, yearly


def test_compared_versions(spark):
    schema = "a int, b string, x double, y int"
    live = [(1, "k", 1.0, 1), (2, "k", 1.0, None), (3, "k", None, 1), (4, "k", 1.0, 1), (5, "k", -2.0, 1)]
    new = [(1, "k", 1.0 + 1e-12, 1), (2, "k", 1.0, None), (3, "k", 0.0, 1), (4, "other", 1.0, 1), (5, "k", -2.0, 2), (6, "k", None, None)]
    compare = lambda a, b: tuple(compare_versions(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), ["a", "b"]).first())
    assert compare(live, new) == (5, 6, 2, 1, 2)
    assert compare(new, new) == (6, 6, 0, 0, 0)
    assert compare([], new) == (0, 6, 6, 0, 0)


@pytest.fixture
def prod(spark, tmp_path):
    """An environment with three readings, the last of which arrived a day after the others."""
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "AR01", "2024/01/01", t, 10, 1, 10, day(2)) for t in ("00:00:00", "10:00:00")] + [(1, "AR01", "2024/01/02", "00:00:00", 5, 1, 20, day(3))]
    folder = write_tables(str(tmp_path / "tables"), rows, rates=yearly([(2024, 20.0)], "industrial"), factors=yearly([(2024, 0.5)], "gridmain"))
    spark.sql(f"CREATE DATABASE release_source LOCATION '{tmp_path}/source'")
    spark.sql(f"CREATE DATABASE release_marts LOCATION '{tmp_path}/marts'")
    spark.sql(f"CREATE TABLE release_source.readings ({sources.schemas.RAW_READINGS.toDDL()}) USING parquet LOCATION '{folder}/power_readings.parquet'")
    for name in ("electricity_rates", "emission_factors"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.csv(f"{tmp_path}/{name}.csv", header=True)
    yield Environment("release_source.readings", f"{tmp_path}/electricity_rates.csv", f"{tmp_path}/emission_factors.csv", "release_marts")
    for name in ("release_source", "release_marts"):
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_releases_report_changes_and_failed_ones_replace_nothing(spark, prod):
    release = lambda **options: {r.mart: tuple(r[1:]) for r in release_marts(spark, {"prod": prod}, "prod", **options).collect()}
    first = release(arrived_until="2024-01-02 12:00:00Z")
    assert first["rollup_daily"] == (0, 1, 1, 0, 0) and len(first) == 13
    with pytest.raises(FailedChecks, match="source_freshness"):
        release(as_of=dt.datetime(2024, 1, 9), strict=("source_freshness", "mart_quality_checks"))
    assert spark.table("release_marts.rollup_daily").count() == 1

    second = release(strict=("source_freshness",))
    assert second["rollup_daily"] == (1, 2, 1, 0, 0) and second["executive_summary"] == (1, 1, 0, 0, 1)
    assert spark.table("release_marts.rollup_daily").count() == 2
    assert spark.table("release_marts.source_freshness").first().status == "pass"
    assert all(live == new and not any(changes) for live, new, *changes in release().values())
