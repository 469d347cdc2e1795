"""Physical plans: pushed filters, broadcasts only of bounded tables, no Python or cartesian steps."""

from __future__ import annotations

import os

import pytest

from sunledger.operators import  balance, quality, rollups
from sunledger.plans.context import Inputs

from .conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, os.path.join(data_root(), "sf0.01"))


def test_running_totals_use_one_window(inputs):
    plan = plan_of(rollups.finish(inputs.daily, "day"))
    assert plan.count("Window [") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_unique_check_of_readings_counts_every_repeated_time(spark):
    # Made-up times: on the grid, off it, cut short and missing.
    times = ["10:05:00"] * 3 + ["10:10:00", "11:05:00", "11:05:00", "10:05:01", "10:05:01", "10:07:00", "10", "10", "", None, None, "10:05:00 ", "1:05:00", "1:05:00"]
    rows = [("m", "d", t) for t in times] + [("n", "d", "10:05:00"), (None, "d", "10:05:00"), (None, "d", "10:05:00")]
    df = spark.createDataFrame(rows, "meter_id string, day string, time string")
    key = ["meter_id", "day", "time"]
    expected = quality.check_unique_key(df, "readings", key).collect()
    assert expected[0].failures == 7
    by_hour = quality.check_unique_times(df, "readings", key[:2], "time")
    assert by_hour.collect() == expected
    assert quality.check_unique_times(df.where("false"), "readings", key[:2], "time").first().failures == 0


def test_key_check_of_readings_shuffles_hours(spark):
    readings = spark.range(12000).selectExpr("'m' as meter_id", "'d' as day", "format_string('%02d:%02d:00', id % 24, 5 * (id % 12)) as time")
    groups = quality.check_relation(readings, "readings", ["meter_id", "day", "time"], ["day"], ["meter_id", "day"])
    exchanges = [line for line in plan_of(groups).splitlines() if "hashpartitioning" in line]
    assert len(exchanges) == 1 and "_hour" in exchanges[0] and "time#" not in exchanges[0]
